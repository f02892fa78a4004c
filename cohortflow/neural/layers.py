"""The layers that a task applies to one mini-batch.

Calling a layer returns its output and a function that takes the loss gradient of that output,
records the gradients of the layer's own tensors, and returns the gradient of its input.

Dense layers take (example, feature) arrays. Layers that run along a signal take (time, channel,
example) arrays, in which every time step and every window of steps is one contiguous matrix.
"""

from collections.abc import Callable
from itertools import cycle
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from cohortflow.learning.arrays import logistic, segment_sums

Tensors = dict[str, np.ndarray]

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
# Keeps gradients that fade along a signal out of the subnormal range, where arithmetic is slow.
GRADIENT_FLOOR = 1e-20
# Where a recurrent layer leaves the gradient of the state that it started from.
START_STATE = "start_state"


class TensorSpec(NamedTuple):
    """A tensor that starts uniform in ``centre ± spread``, and is measured in ``unit``s.

    The unit scales both the start and every optimizer step. Weights that meet raw readings get a
    small one, so that a network can learn from unscaled input.
    """

    shape: tuple[int, ...]
    spread: float = 0.0
    centre: float = 0.0
    unit: float = 1.0


class PassContext(NamedTuple):
    """The weights of one pass; in training also its random source and its gradients."""

    weights: Tensors
    random: np.random.Generator | None = None
    gradients: Tensors | None = None


class Layer(NamedTuple):
    """A differentiable step and the tensors that it owns."""

    apply: Callable
    tensors: dict[str, TensorSpec] = {}


class Histories(NamedTuple):
    """Visit sequences laid end to end, with the hidden state that each one starts from."""

    visit_offsets: np.ndarray
    code_offsets: np.ndarray
    codes: np.ndarray
    start_state: np.ndarray


def _affine_tensor_specs(
    name: str, shape: tuple[int, ...], unit: float = 1.0
) -> dict[str, TensorSpec]:
    spread = float(np.prod(shape[1:])) ** -0.5
    return {
        f"{name}.weight": TensorSpec(shape, spread, unit=unit),
        f"{name}.bias": TensorSpec(shape[:1], spread),
    }


def _gate_tensor_specs(
    name: str, inputs: int, units: int, gates: int
) -> dict[str, TensorSpec]:
    rows, spread = gates * units, units**-0.5
    shapes = {
        "w_ih": (rows, inputs),
        "w_hh": (rows, units),
        "b_ih": (rows,),
        "b_hh": (rows,),
    }
    return {
        f"{name}.{part}": TensorSpec(shape, spread) for part, shape in shapes.items()
    }


def _dropout_mask(
    run: PassContext, shape: tuple[int, ...], rate: float
) -> np.ndarray | int:
    if run.random is None:
        return 1
    return (run.random.random(shape, np.float32) >= rate) / np.float32(1 - rate)


def dense(name: str, inputs: int, outputs: int, unit: float = 1.0) -> Layer:
    """Multiply by a weight matrix and add a bias."""

    def apply(x, run):
        weight = run.weights[f"{name}.weight"]

        def backward(dy):
            run.gradients[f"{name}.weight"][:] = dy.T @ x
            run.gradients[f"{name}.bias"][:] = dy.sum(axis=0)
            return dy @ weight

        return x @ weight.T + run.weights[f"{name}.bias"], backward

    return Layer(apply, _affine_tensor_specs(name, (outputs, inputs), unit))


def relu() -> Layer:
    """Clip at zero from below."""
    return Layer(lambda x, run: (np.maximum(x, 0), lambda dy: dy * (x > 0)))


def sigmoid() -> Layer:
    """Squash into (0, 1)."""

    def apply(x, run):
        y = logistic(x)
        return y, lambda dy: dy * y * (1 - y)

    return Layer(apply)


def dropout(rate: float) -> Layer:
    """Zero a random share of the values in training, scaling up the rest."""

    def apply(x, run):
        mask = _dropout_mask(run, x.shape, rate)
        return x * mask, lambda dy: dy * mask

    return Layer(apply)


def input_norm(name: str, width: int) -> Layer:
    """Batch-normalise the input: by the batch in training, by running statistics afterwards."""

    def apply(x, run):
        mean = run.weights[f"{name}.mean"]
        variance = run.weights[f"{name}.var"]
        if run.random is not None:
            batch_mean = x.mean(axis=0)
            batch_variance = x.var(axis=0)
            mean += NORM_MOMENTUM * (batch_mean - mean)
            variance += NORM_MOMENTUM * (batch_variance - variance)
            mean, variance = batch_mean, batch_variance
        standard = (x - mean) / np.sqrt(variance + NORM_EPSILON)

        def backward(dy):
            run.gradients[f"{name}.weight"][:] = (dy * standard).sum(axis=0)
            run.gradients[f"{name}.bias"][:] = dy.sum(axis=0)

        return (
            standard * run.weights[f"{name}.weight"] + run.weights[f"{name}.bias"],
            backward,
        )

    starts = {"mean": 0.0, "var": 1.0, "weight": 1.0, "bias": 0.0}
    return Layer(
        apply,
        {
            f"{name}.{part}": TensorSpec((width,), centre=at)
            for part, at in starts.items()
        },
    )


def as_channel() -> Layer:
    """Lay the input out as a one-channel signal."""
    return Layer(
        lambda x, run: (np.ascontiguousarray(x.T)[:, None, :], lambda dy: None)
    )


def flatten_channels() -> Layer:
    """Lay each example's signal out channel by channel."""
    return Layer(
        lambda x, run: (x.T.reshape(x.shape[2], -1), lambda dy: dy.reshape(x.T.shape).T)
    )


def last_step() -> Layer:
    """Keep the channels of a signal's last time step."""

    def apply(x, run):
        def backward(dy):
            dx = np.zeros_like(x)
            dx[-1] = dy.T
            return dx

        return x[-1].T, backward

    return Layer(apply)


def pooled_convolution(
    name: str, inputs: int, outputs: int, span: int, unit: float = 1.0
) -> Layer:
    """Convolve without padding, then keep the larger of each pair of positions."""

    def apply(x, run):
        x = np.ascontiguousarray(x)
        positions = (len(x) - span + 1) // 2 * 2
        examples = x.shape[2]
        strides = (inputs * examples * x.itemsize, examples * x.itemsize, x.itemsize)
        windows = as_strided(
            x, (positions, span * inputs, examples), strides, writeable=False
        )
        kernel = run.weights[f"{name}.weight"].mT.reshape(outputs, -1)
        even = kernel @ windows[0::2]
        odd = kernel @ windows[1::2]

        def backward(dy):
            unpooled = np.empty((positions, outputs, examples), x.dtype)
            unpooled[0::2] = dy * (even >= odd)
            unpooled[1::2] = dy - unpooled[0::2]
            by_offset = (
                (unpooled @ windows.mT).sum(axis=0).reshape(outputs, span, inputs)
            )
            run.gradients[f"{name}.weight"][:] = by_offset.mT
            run.gradients[f"{name}.bias"][:] = dy.sum(axis=0).sum(axis=1)
            spread = (kernel.T @ unpooled).reshape(positions, span, inputs, examples)
            dx = np.zeros_like(x)
            for offset in range(span):
                dx[offset : offset + positions] += spread[:, offset]
            return dx

        return np.maximum(even, odd) + run.weights[f"{name}.bias"][:, None], backward

    return Layer(apply, _affine_tensor_specs(name, (outputs, inputs, span), unit))


def lstm(name: str, inputs: int, units: int, unit: float = 1.0) -> Layer:
    """Run a long short-term memory from a zero state; its gates are in the order i, f, g, o."""
    tensors = _gate_tensor_specs(name, inputs, units, gates=4)
    tensors[f"{name}.w_ih"] = tensors[f"{name}.w_ih"]._replace(unit=unit)

    def apply(x, run):
        steps, _, examples = x.shape
        w_ih, w_hh, b_ih, b_hh = (run.weights[tensor] for tensor in tensors)
        weight = np.column_stack([w_hh, w_ih, b_ih + b_hh])
        # A sigmoid is a halved and shifted tanh, so one call can squash all four gates.
        halves = np.repeat(np.array([0.5, 0.5, 1, 0.5], x.dtype), units)[:, None]
        halved_weight = weight * halves
        slope = np.repeat(halves, examples, axis=1)
        shift = 1 - slope

        # Step t reads the previous output, its own input and a constant 1.
        reads = np.ones((steps + 1, units + inputs + 1, examples), x.dtype)
        reads[0, :units], reads[:-1, units:-1] = 0, x
        outputs = reads[1:, :units]
        cell = np.zeros((units, examples), x.dtype)
        # A step works in place, in a slot that holds its four gates and three products. Scoring
        # never looks back, so there one slot serves every step.
        trail = np.empty(
            (1 if run.gradients is None else steps, 7, units, examples), x.dtype
        )
        stacked_gates = trail.reshape(len(trail), -1, examples)[:, : 4 * units]
        slots = list(zip(stacked_gates, *trail.swapaxes(0, 1)))
        for read, output, slot in zip(reads, outputs, cycle(slots)):
            gates, i, f, g, o, written, kept, squashed = slot
            np.tanh(np.dot(halved_weight, read, out=gates), out=gates)
            gates *= slope
            gates += shift
            np.add(
                np.multiply(i, g, out=written), np.multiply(f, cell, out=kept), out=cell
            )
            np.multiply(o, np.tanh(cell, out=squashed), out=output)

        def backward(dy):
            dy = dy + GRADIENT_FLOOR
            dx = np.empty_like(x)
            d_weight = np.zeros_like(weight)
            d_read = np.zeros((units + inputs, examples), x.dtype)
            d_cell = np.zeros_like(cell)
            d_output = d_read[:units]
            d_input = d_read[units:]
            d_gates = np.empty_like(slope)
            d_i, d_f, d_g, d_o = d_gates.reshape(4, units, examples)
            transposed = np.ascontiguousarray(weight.T[:-1])
            for t in reversed(range(steps)):
                (gates, i, f, _, o, written, kept, squashed), output = (
                    slots[t],
                    outputs[t],
                )
                d_output += dy[t]
                d_cell += d_output * (o - output * squashed)
                np.multiply(d_cell, written, out=d_i)
                np.multiply(d_cell, kept, out=d_f)
                np.multiply(d_cell, np.add(i, written, out=d_g), out=d_g)
                np.multiply(d_output, output, out=d_o)
                d_gates *= 1 - gates
                d_cell *= f
                d_weight += d_gates @ reads[t].T
                np.dot(transposed, d_gates, out=d_read)
                dx[t] = d_input
            parts = (
                d_weight[:, units:-1],
                d_weight[:, :units],
                d_weight[:, -1],
                d_weight[:, -1],
            )
            for tensor, part in zip(tensors, parts):
                run.gradients[tensor][:] = part
            return dx

        return outputs, backward

    return Layer(apply, tensors)


def visit_embedding(name: str, width: int, outputs: int, dropout_rate: float) -> Layer:
    """Apply dropout, a dense layer and tanh to each visit's 0/1 vector, without building it."""

    def apply(histories, run):
        kept = _dropout_mask(run, (len(histories.codes), 1), dropout_rate)
        columns = run.weights[f"{name}.weight"].T[histories.codes] * kept
        y = np.tanh(
            segment_sums(columns, histories.code_offsets) + run.weights[f"{name}.bias"]
        )

        def backward(dy):
            d_sum = dy * (1 - y * y)
            d_columns = np.repeat(d_sum, np.diff(histories.code_offsets), axis=0) * kept
            for row, d_column in zip(run.gradients[f"{name}.weight"], d_columns.T):
                row[:] = np.bincount(histories.codes, d_column, minlength=width)
            run.gradients[f"{name}.bias"][:] = d_sum.sum(axis=0)

        return (y, histories), backward

    return Layer(apply, _affine_tensor_specs(name, (outputs, width)))


def gru(name: str, inputs: int, units: int) -> Layer:
    """Run a gated recurrent unit (gates r, z, n) to each history's last visit, without padding."""
    tensors = _gate_tensor_specs(name, inputs, units, gates=3)

    def apply(embedded, run):
        x, histories = embedded
        w_ih, w_hh, b_ih, b_hh = (run.weights[tensor] for tensor in tensors)
        from_input = x @ w_ih.T + b_ih
        first = histories.visit_offsets[:-1]
        lengths = np.diff(histories.visit_offsets)
        state = histories.start_state.copy()
        active, trail = np.arange(len(state)), []
        for t in range(lengths.max()):
            active = active[lengths[active] > t]
            visits, before = first[active] + t, state[active]
            a, b = from_input[visits], before @ w_hh.T + b_hh
            both = logistic(a[:, :-units] + b[:, :-units])
            r, z, b_n = both[:, :units], both[:, units:], b[:, -units:]
            n = np.tanh(a[:, -units:] + r * b_n)
            state[active] = (1 - z) * n + z * before
            if run.gradients is not None:
                trail.append((active, visits, before, r, z, n, b_n))

        def backward(dy):
            d_state = dy.copy()
            previous = np.empty((len(x), units), x.dtype)
            d_a = np.empty_like(from_input)
            d_b = np.empty_like(from_input)
            for active, visits, before, r, z, n, b_n in reversed(trail):
                d_after = d_state[active]
                d_n = d_after * (1 - z) * (1 - n * n)
                d_r = d_n * b_n * r * (1 - r)
                d_z = d_after * (before - n) * z * (1 - z)
                d_a[visits] = np.hstack([d_r, d_z, d_n])
                d_b[visits] = np.hstack([d_r, d_z, d_n * r])
                d_state[active] = d_after * z + d_b[visits] @ w_hh
                previous[visits] = before
            parts = d_a.T @ x, d_b.T @ previous, d_a.sum(axis=0), d_b.sum(axis=0)
            for tensor, part in zip(tensors, parts):
                run.gradients[tensor][:] = part
            run.gradients[START_STATE] = d_state
            return d_a @ w_ih

        return state, backward

    return Layer(apply, tensors)
