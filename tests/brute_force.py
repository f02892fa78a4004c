"""Naive NumPy reference implementations of the models, evaluated one example at a time."""

from collections import defaultdict

import numpy as np

from cohortflow.plans.samples_sql import READ_SVMLIGHT
from tests.support import run_sql

SAMPLE_SCHEMA = "patient_id bigint, label int, idxs array<bigint>, vals array<double>"


def sigmoid(x):
    return np.exp(-np.logaddexp(0, -x))


def softmax(logits):
    return np.exp(logits - np.logaddexp.reduce(logits))


def generate_samples(n_samples, n_features, seed=0):
    """Generate sparse samples, some empty, with labels drawn from a random logistic model."""
    rng = np.random.default_rng(seed)
    true_weights = rng.normal(0, 2, n_features)
    samples = []
    for n in range(n_samples):
        idxs = np.sort(rng.choice(n_features - 1, rng.integers(0, 6), replace=False))
        vals = rng.normal(0.5, 0.5, len(idxs)).round(3)
        label = int(rng.random() < sigmoid(true_weights[idxs] @ vals))
        samples.append((7 * n, label, idxs.tolist(), vals.tolist()))
    return samples


def to_svmlight_lines(samples, with_ids=True):
    return [
        " ".join(
            [
                f"{patient_id} {label}" if with_ids else str(label),
                *map("{}:{}".format, *sparse_vector),
            ]
        )
        for patient_id, label, *sparse_vector in samples
    ]


def dense(samples, n_features):
    """Convert sparse samples to a dense feature matrix and a label vector."""
    matrix = np.zeros((len(samples), n_features))
    for row, (_, _, idxs, vals) in zip(matrix, samples):
        row[idxs] = vals
    return matrix, np.array([sample[1] for sample in samples])


def load_table_samples(data_dir, condition):
    sql = f"SELECT * EXCLUDE (data_split) FROM ({READ_SVMLIGHT}) WHERE {condition} ORDER BY 1"
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def fit_logistic_newton(matrix, labels):
    """Return the weights and intercept that minimise summed log loss plus ``0.5 * ||w||^2``."""
    nonzero_columns = matrix.any(axis=0)
    design = np.column_stack([matrix[:, nonzero_columns], np.ones(len(matrix))])
    penalty = np.diag([1.0] * nonzero_columns.sum() + [0.0])
    coefs = np.zeros(len(penalty))
    for _ in range(12):
        p = sigmoid(design @ coefs)
        hessian = design.T * (p * (1 - p)) @ design + penalty
        coefs -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty @ coefs)
    weights = np.zeros(len(nonzero_columns))
    weights[nonzero_columns] = coefs[:-1]
    return weights, coefs[-1]


def run_gradient_descent(matrix, labels, eta, mu, steps=20):
    weights = np.zeros(matrix.shape[1])
    for _ in range(steps):
        mean_gradient = (labels - sigmoid(matrix @ weights)) @ matrix / len(labels)
        weights += eta * (mean_gradient - mu * weights)
    return weights


def run_sequential_sgd(samples, n_features, eta=0.01):
    weights = np.zeros(n_features)
    for row, label in zip(*dense(sorted(samples), n_features)):
        weights += eta * (label - sigmoid(row @ weights)) * row
    return weights


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def load_tensors(data_dir, network):
    """Return a network's tensors, keyed by epoch and then by tensor name."""
    tensors_by_epoch = defaultdict(dict)
    for row in run_sql(
        data_dir, f"FROM network_weights WHERE network = '{network}'"
    ).to_pylist():
        tensors_by_epoch[row["epoch_no"]][row["tensor"]] = np.reshape(
            row["cells"], row["dims"]
        )
    return dict(sorted(tensors_by_epoch.items()))


def load_complete_recordings(data_dir):
    finite_count_sql = "len([x FOR x IN readings IF isfinite(x)])"
    sql = f"FROM eeg_segments WHERE len(readings) = 178 AND {finite_count_sql} = 178 ORDER BY segment_id"
    return run_sql(data_dir, sql).to_pylist()


def _apply_dense_layer(tensors, layer, x):
    return tensors[f"{layer}.weight"] @ x + tensors[f"{layer}.bias"]


def mlp_logits(tensors, readings):
    x = (np.array(readings) - tensors["bn.mean"]) / np.sqrt(tensors["bn.var"] + 1e-5)
    x = x * tensors["bn.weight"] + tensors["bn.bias"]
    for layer in ("fc1", "fc2"):
        x = _apply_dense_layer(tensors, layer, x).clip(0)
    return _apply_dense_layer(tensors, "out", x)


def cnn_logits(tensors, readings):
    channels = [np.array(readings)]
    for layer in ("conv1", "conv2", "conv3"):
        convolved = [
            (bias + sum(np.correlate(*pair) for pair in zip(channels, kernels))).clip(0)
            for kernels, bias in zip(
                tensors[f"{layer}.weight"], tensors[f"{layer}.bias"]
            )
        ]
        channels = [np.maximum(row[0:-1:2], row[1::2]) for row in convolved]
    return _apply_dense_layer(
        tensors,
        "out",
        _apply_dense_layer(tensors, "fc1", np.concatenate(channels)).clip(0),
    )


def lstm_logits(tensors, readings):
    inputs = [np.array([reading]) for reading in readings]
    for layer in ("lstm1", "lstm2"):
        h, c, outputs = np.zeros(16), np.zeros(16), []
        bias = tensors[f"{layer}.b_ih"] + tensors[f"{layer}.b_hh"]
        for x in inputs:
            gates = tensors[f"{layer}.w_ih"] @ x + tensors[f"{layer}.w_hh"] @ h + bias
            i, f, g, o = gates.reshape(4, 16)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            outputs.append(h)
        inputs = outputs
    return _apply_dense_layer(tensors, "out", inputs[-1].clip(0))


def gru_logits(tensors, visits):
    h = np.zeros(16)
    for codes in visits:
        multi_hot = np.isin(np.arange(tensors["fc1.weight"].shape[1]), codes)
        x = np.tanh(_apply_dense_layer(tensors, "fc1", multi_hot))
        input_gates = (tensors["gru.w_ih"] @ x + tensors["gru.b_ih"]).reshape(3, 16)
        hidden_gates = (tensors["gru.w_hh"] @ h + tensors["gru.b_hh"]).reshape(3, 16)
        r, z = sigmoid(input_gates[:2] + hidden_gates[:2])
        h = (1 - z) * np.tanh(input_gates[2] + r * hidden_gates[2]) + z * h
    return _apply_dense_layer(tensors, "out", h)


SIGNAL_LOGITS = {"mlp": mlp_logits, "cnn": cnn_logits, "lstm": lstm_logits}
