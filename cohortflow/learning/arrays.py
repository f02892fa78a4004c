"""The arrays that a task works on: NumPy views of its Arrow rows, and a model of bounded size."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Models travel with every task, so this is the most weights that one job may hold.
MAX_WEIGHTS = 10_000_000


def check_model_size(weights: int) -> None:
    """Refuse a model too large to send to every task, as a runaway vocabulary would make it."""
    if weights > MAX_WEIGHTS:
        raise ValueError(
            f"{weights} weights are more than the {MAX_WEIGHTS} that a job may hold"
        )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Return a list column's elements end to end, after the offsets at which its rows start."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    offsets = whole.offsets.to_numpy()
    return offsets - offsets[0], whole.flatten()


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Return a list column with one row per row of the matrix."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add up ``values`` between consecutive offsets; an empty segment gives zeros."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def logistic(margins: np.ndarray) -> np.ndarray:
    """Return the sigmoid, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class SparseRows(NamedTuple):
    """Labelled samples in compressed-row form."""

    labels: np.ndarray
    offsets: np.ndarray
    idxs: np.ndarray
    vals: np.ndarray

    @classmethod
    def of(cls, samples: pa.Table | pa.RecordBatch) -> "SparseRows":
        """View the ``label``, ``idxs`` and ``vals`` columns."""
        offsets, idxs = flatten_list_array(samples["idxs"])
        _, vals = flatten_list_array(samples["vals"])
        return cls(
            samples["label"].to_numpy(), offsets, idxs.to_numpy(), vals.to_numpy()
        )

    def slice(self, start: int, stop: int) -> "SparseRows":
        """View a range of the samples."""
        offsets = self.offsets[start : stop + 1]
        cells = slice(offsets[0], offsets[-1])
        return SparseRows(
            self.labels[start:stop],
            offsets - offsets[0],
            self.idxs[cells],
            self.vals[cells],
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each sample's sum of weight times value."""
        return segment_sums(weights[self.idxs] * self.vals, self.offsets)

    def feature_totals(self, per_sample: np.ndarray, width: int) -> np.ndarray:
        """Return each feature's sum over the samples of ``per_sample`` times its value."""
        terms = np.repeat(per_sample, np.diff(self.offsets)) * self.vals
        return np.bincount(self.idxs, terms, minlength=width)
