"""Test column expressions against plain Python equivalents."""

from datetime import date

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from cohortflow.functions import probability
from cohortflow.functions.codes import icd9_root
from cohortflow.functions.dates import parse_date
from cohortflow.functions.draws import uniform_draw
from cohortflow.functions.numbers import parse_number, six_decimals
from cohortflow.functions.vectors import dense_multi_hot, to_ml_vector
from tests import brute_force


def evaluate(spark, column_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_six_decimals_matches_python_formatting(spark):
    rng = np.random.default_rng(0)
    near_ties = [(n + 0.5) / 1e6 for n in range(0, 3_000_000, 997)]
    mixed_magnitudes = (
        rng.normal(size=3000) * 10.0 ** rng.integers(-9, 18, 3000)
    ).tolist()
    values = (
        [n / 128 for n in range(-200, 200)]
        + near_ties
        + mixed_magnitudes
        + [-0.0, 2.0**33, 2.0**62]
    )
    assert evaluate(spark, six_decimals, "double", values) == [
        f"{value:f}" for value in values
    ]


def test_six_decimals_formats_large_values_exactly(spark):
    values = [
        2.0**63,
        -1e23,
        1.7e308,
        *(f * 2.0**n for n in range(62, 1023, 3) for f in (1, -1.7)),
    ]
    assert evaluate(spark, six_decimals, "double", values) == [
        f"{value:f}" for value in values
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "2.5E-1": 0.25}
    invalid_inputs = [
        "",
        ".",
        "e5",
        "NaN",
        "Infinity",
        "1e400",
        "0,5",
        " 1",
        "1f",
        "١",
        None,
    ]
    parsed = evaluate(spark, parse_number, "string", [*valid_cases, *invalid_inputs])
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_invalid_dates_return_null_or_raise_in_strict_mode(spark):
    date_strings = ["2024-02-29", None, "2023-02-29", "2024-2-29", "2024-02-29T00"]
    assert evaluate(spark, parse_date, "string", date_strings) == [
        date(2024, 2, 29),
        *[None] * 4,
    ]

    def parse_strict(column):
        return parse_date(column, strict=True)

    assert evaluate(spark, parse_strict, "string", date_strings[:2]) == [
        date(2024, 2, 29),
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="2023-02-29"):
        evaluate(spark, parse_strict, "string", date_strings[:3])


def test_icd9_root_is_idempotent(spark):
    roots = {
        "E8123": "E812",
        "V0123": "V01",
        "v0123": "v012",
        " 0123": " 01",
        "É8": "É8",
        "": None,
    }
    assert evaluate(spark, icd9_root, "string", roots) == list(roots.values())
    assert evaluate(spark, icd9_root, "string", roots.values()) == list(roots.values())


def test_probability_functions_handle_extreme_logits_and_ties(spark):
    logits = [[1.0, 3.0, 3.0], [1e4, -1e4, 0.0], [-1e4, -1e4, -1e4]]

    def evaluate_on_logits(column_fn):
        return evaluate(spark, column_fn, "array<double>", logits)

    assert evaluate_on_logits(probability.argmax) == [1, 0, 0]
    expected = [brute_force.softmax(np.array(row)) for row in logits]
    np.testing.assert_allclose(evaluate_on_logits(probability.softmax), expected)
    losses = evaluate_on_logits(lambda x: probability.cross_entropy(x, F.lit(1)))
    assert losses == pytest.approx([-np.log(expected[0][1]), 2e4, np.log(3)])
    assert evaluate(spark, probability.sigmoid, "double", [-1e308, 0.0, 1e308]) == [
        0,
        0.5,
        1,
    ]


def test_dense_multi_hot_sets_only_given_indices(spark):
    visits = [[], [0], [4], [1, 2], [0, 1, 2, 3, 4]]
    vectors = evaluate(spark, lambda x: dense_multi_hot(x, 5), "array<bigint>", visits)
    assert vectors == [[int(n in visit) for n in range(5)] for visit in visits]


def test_to_ml_vector_preserves_index_zero_and_full_precision(spark):
    def build_vector(idxs):
        return to_ml_vector(idxs, F.transform(idxs, lambda idx: (idx + 1) / 3), 9)

    vectors = evaluate(spark, build_vector, "array<bigint>", [[], [0, 7]])
    assert vectors == [SparseVector(9, {}), SparseVector(9, {0: 1 / 3, 7: 8 / 3})]


def test_draws_are_uniform_and_independent_across_streams_and_seeds(spark):
    streams = [uniform_draw(*stream, "id") for stream in [("a", 1), ("b", 1), ("a", 2)]]
    draws = np.array(spark.range(20_000).select(streams).collect())
    assert (
        abs(np.sort(draws, axis=0) - np.linspace(0, 1, len(draws))[:, None]).max()
        < 0.015
    )
    assert abs(np.corrcoef(draws.T) - np.eye(3)).max() < 0.03
