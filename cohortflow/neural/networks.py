"""Network architectures: four EEG signal classifiers and one model over visit histories."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortflow.learning.arrays import check_model_size, flatten_list_array
from cohortflow.neural import layers
from cohortflow.neural.layers import Histories, Layer, PassContext, Tensors, TensorSpec
from cohortflow.schemas import SIGNAL_CLASSES, SIGNAL_LENGTH

# Raw EEG readings are tens to hundreds of microvolts.
READING_UNIT = 1 / 64
VISIT_STATE_UNITS = 16


class InputSpec(NamedTuple):
    """A network's input columns, a SQL expression counting values per row, and a batch reader."""

    columns: tuple[str, ...]
    size_sql: str
    read: Callable[[pa.Table, np.dtype], np.ndarray | Histories]


@dataclass(frozen=True)
class Network:
    """A network architecture with its input spec and optimizer settings."""

    name: str
    input: InputSpec
    layers: tuple[Layer, ...]
    step_size: float
    batch_size: int

    def __post_init__(self):
        check_model_size(self.size)
        if self.batch_size < 1 or not self.step_size > 0:
            raise ValueError("the batch size and the step size must be positive")

    def tuned(self, batch_size: int | None, step_size: float | None) -> "Network":
        """Return a copy with the given optimizer settings; ``None`` keeps the current value."""
        options = {"batch_size": batch_size, "step_size": step_size}
        return replace(
            self, **{key: value for key, value in options.items() if value is not None}
        )

    @property
    def size(self) -> int:
        """Return the total number of parameters."""
        return sum(math.prod(spec.shape) for spec in self.specs.values())

    @cached_property
    def specs(self) -> dict[str, TensorSpec]:
        """Return the tensor specs by name, in the order of the flat parameter vector."""
        return {
            name: spec for layer in self.layers for name, spec in layer.tensors.items()
        }

    def per_parameter(self, field: str) -> np.ndarray:
        """Expand a ``TensorSpec`` field into a flat vector with one value per parameter."""
        specs = self.specs.values()
        values = np.array([getattr(spec, field) for spec in specs], np.float32)
        return np.repeat(values, [math.prod(spec.shape) for spec in specs])

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return a randomly initialized flat parameter vector."""
        centre, spread, unit = map(self.per_parameter, ("centre", "spread", "unit"))
        noise = (
            np.random.default_rng(seed).uniform(-1, 1, len(centre)).astype(np.float32)
        )
        return (centre + spread * noise) * unit

    def tensors(self, parameters: np.ndarray) -> Tensors:
        """View a flat parameter vector as named tensors."""
        end_offsets = np.cumsum([math.prod(spec.shape) for spec in self.specs.values()])
        chunks = zip(self.specs.items(), np.split(parameters, end_offsets))
        return {name: chunk.reshape(spec.shape) for (name, spec), chunk in chunks}

    def forward(
        self, rows: pa.Table, ctx: PassContext
    ) -> tuple[np.ndarray, list[Callable]]:
        """Return the output for a batch of rows, and each layer's backward function."""
        precision = next(iter(ctx.weights.values())).dtype
        activations = self.input.read(rows, precision)
        backward_fns = []
        for layer in self.layers:
            activations, backward = layer.apply(activations, ctx)
            backward_fns.append(backward)
        return activations, backward_fns

    def assess(self, rows: pa.Table, ctx: PassContext) -> np.ndarray:
        """Return a batch's size, summed cross-entropy and number of correct predictions.

        In training, also backpropagate the mean cross-entropy into ``ctx.gradients``.
        """
        logits, backward_fns = self.forward(rows, ctx)
        labels = rows["label"].to_numpy()
        row_indices = np.arange(len(rows))
        shifted = logits - logits.max(axis=1, keepdims=True)
        log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
        if ctx.gradients is not None:
            gradient = np.exp(log_probs)
            gradient[row_indices, labels] -= 1
            gradient /= len(rows)
            for backward in reversed(backward_fns):
                gradient = backward(gradient)
        num_correct = (logits.argmax(axis=1) == labels).sum()
        return np.array(
            [len(rows), -log_probs[row_indices, labels].sum(), num_correct], np.float64
        )


def _read_signals(rows: pa.Table, precision: np.dtype) -> np.ndarray:
    _, readings = flatten_list_array(rows["readings"])
    return (
        readings.to_numpy()
        .astype(precision, copy=False)
        .reshape(len(rows), SIGNAL_LENGTH)
    )


def _read_histories(rows: pa.Table, precision: np.dtype) -> Histories:
    visit_offsets, visits = flatten_list_array(rows["visits"])
    code_offsets, codes = flatten_list_array(visits)
    _, states = flatten_list_array(rows["start_state"])
    start_state = states.to_numpy().astype(precision).reshape(len(rows), -1)
    return Histories(visit_offsets, code_offsets, codes.to_numpy(), start_state)


SIGNAL_INPUT = InputSpec(("readings",), str(SIGNAL_LENGTH), _read_signals)
HISTORY_INPUT = InputSpec(
    ("visits", "start_state"),
    f"size(flatten(visits)) + {VISIT_STATE_UNITS} * size(visits)",
    _read_histories,
)


def _build_baseline() -> Network:
    stack = (
        layers.dense("fc1", SIGNAL_LENGTH, 16, READING_UNIT),
        layers.sigmoid(),
        layers.dense("out", 16, len(SIGNAL_CLASSES)),
    )
    return Network("baseline", SIGNAL_INPUT, stack, step_size=0.01, batch_size=32)


def _build_mlp() -> Network:
    stack = (
        layers.input_norm("bn", SIGNAL_LENGTH),
        *(layers.dense("fc1", SIGNAL_LENGTH, 89), layers.dropout(0.3), layers.relu()),
        *(layers.dense("fc2", 89, 16), layers.dropout(0.3), layers.relu()),
        layers.dense("out", 16, len(SIGNAL_CLASSES)),
    )
    return Network("mlp", SIGNAL_INPUT, stack, step_size=0.005, batch_size=64)


def _build_cnn() -> Network:
    stack = (
        layers.as_channel(),
        *(
            layers.pooled_convolution("conv1", 1, 6, span=5, unit=READING_UNIT),
            layers.relu(),
        ),
        *(layers.pooled_convolution("conv2", 6, 16, span=5), layers.relu()),
        *(layers.pooled_convolution("conv3", 16, 32, span=5), layers.relu()),
        layers.flatten_channels(),
        *(layers.dense("fc1", 32 * 18, 128), layers.dropout(0.3), layers.relu()),
        layers.dense("out", 128, len(SIGNAL_CLASSES)),
    )
    return Network("cnn", SIGNAL_INPUT, stack, step_size=0.002, batch_size=64)


def _build_lstm() -> Network:
    stack = (
        layers.as_channel(),
        *(layers.lstm("lstm1", 1, 16, READING_UNIT), layers.dropout(0.1)),
        *(layers.lstm("lstm2", 16, 16), layers.last_step(), layers.relu()),
        layers.dense("out", 16, len(SIGNAL_CLASSES)),
    )
    return Network("lstm", SIGNAL_INPUT, stack, step_size=0.02, batch_size=128)


SIGNAL_NETWORKS = {
    "baseline": _build_baseline,
    "mlp": _build_mlp,
    "cnn": _build_cnn,
    "lstm": _build_lstm,
}


def build_signal_network(name: str) -> Network:
    """Return an EEG architecture by name."""
    if name not in SIGNAL_NETWORKS:
        raise ValueError(
            f"unknown network type {name!r}; choose from {list(SIGNAL_NETWORKS)}"
        )
    return SIGNAL_NETWORKS[name]()


def build_visit_network(vocab_size: int, dropout_rate: float = 0.3) -> Network:
    """Return the mortality architecture for visits encoded over ``vocab_size`` diagnosis roots."""
    stack = (
        layers.visit_embedding("fc1", vocab_size, 32, dropout_rate),
        layers.gru("gru", 32, VISIT_STATE_UNITS),
        layers.dense("out", VISIT_STATE_UNITS, 2),
    )
    return Network("gru", HISTORY_INPUT, stack, step_size=0.005, batch_size=32)
