"""Vectorised work inside tasks, on pieces of Arrow batches that are small enough for memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 18
GROUP_ROWS = 100_000

Columns = dict[str, np.ndarray | pa.Array | list]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where consecutive runs of these lengths begin, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element of the runs that ``offsets`` delimit, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for many ranges at once."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut ``values`` into one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _split_batch(rows: pa.RecordBatch, piece_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, by the size of the texts or lists in its first column."""
    first = rows.column(0)
    sizes = (
        pc.list_value_length(first)
        if pa.types.is_list(first.type)
        else pc.binary_length(first)
    )
    ends = np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // piece_bytes, prepend=-1))
    for start, stop in pairwise([*cuts, len(rows)]):
        yield rows.slice(start, stop - start)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Cast named columns to the fields of a schema."""

    def typed(values, kind: pa.DataType) -> pa.Array:
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    return pa.record_batch(
        [typed(columns[field.name], field.type) for field in schema], schema
    )


def release_unused_memory() -> None:
    """Return freed memory to the system, or an idle process keeps its peak in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_to_struct(
    compute: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a struct column that ``compute`` fills, from one Arrow array per input."""
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for piece in _split_batch(
                pa.RecordBatch.from_struct_array(batch), piece_bytes
            ):
                yield to_record_batch(
                    compute(*piece.columns), arrow_fields
                ).to_struct_array()
        release_unused_memory()

    arguments = F.struct(*(column.alias(f"_{at}") for at, column in enumerate(inputs)))
    # The mark keeps the optimizer from evaluating it again for a filter on its result.
    return F.arrow_udf(evaluate, fields).asNondeterministic()(arguments)


def flat_map_rows(
    rows: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``rows`` by any number of rows that ``compute`` makes of one array per column."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _split_batch(batch, piece_bytes):
                yield to_record_batch(compute(*piece.columns), fields)
        release_unused_memory()

    return rows.mapInArrow(evaluate, schema)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, enough: int
) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, waiting)) >= enough:
            cut = np.searchsorted(
                batch[key].to_numpy(), waiting[-1][key][-1].as_py(), "right"
            )
            if cut < len(batch):
                whole = pa.concat_batches([*waiting, batch.slice(0, cut)])
                waiting = []
                batch = batch.slice(cut)
                yield whole
        waiting.append(batch)
    if waiting:
        yield pa.concat_batches(waiting)


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    rows_at_once: int = GROUP_ROWS,
) -> DataFrame:
    """Shuffle by an integer ``key`` and hand ``compute`` whole groups, in ascending key order.

    Small groups come many at a time, so their number costs nothing. A task holds about
    ``rows_at_once`` rows and one group more; the caller must bound the size of a group.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _rebatch_by_group(batches, key, rows_at_once):
            for columns in compute(groups):
                yield to_record_batch(columns, fields)
        release_unused_memory()

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(evaluate, schema)


def group_slices(sorted_keys: np.ndarray) -> Iterator[slice]:
    """Yield the stretch of each distinct key."""
    cuts = np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts, len(sorted_keys)])
    )
