"""Score calibration by isotonic regression: the best non-decreasing fit to the labels.

Uses the pool adjacent violators algorithm (PAVA): the fit is constant on *pools* of adjacent
scores, and a pool is merged into the previous one until their positive rates increase. Merge order
does not matter, so each score band is pooled in its own task, followed by progressively wider
ranges of bands. Rates strictly increase across pools, so n samples produce at most about n^(2/3)
pools, and typically n^(1/3).
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.joins import lookup_join
from cohortflow.operators.roc import NUM_BANDS, SCORE_DECIMALS
from cohortflow.workspace import materialize

# A curve is piecewise linear, with one row per segment, and covers scores from 0 to 1.
CURVE_SCHEMA = (
    "low double, high double, low_risk double, high_risk double, samples bigint"
)
# Number of bands merged per task at each level. Each band has under a million distinct scores.
RANGE_BANDS = (1, 32, NUM_BANDS)

_POOL_SCHEMA = "low double, high double, samples bigint, positives bigint"


def _band_index_sql(score_col: str) -> str:
    return f"int(least(floor({score_col} * {NUM_BANDS}), {NUM_BANDS - 1}))"


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent pools until positive rates increase, using exact integer comparisons."""
    stack: list[tuple] = []
    ordered = pools.sort_by("low").select(["low", "high", "samples", "positives"])
    for low, high, samples, positives in zip(
        *(column.to_pylist() for column in ordered.columns)
    ):
        while stack and stack[-1][3] * samples >= positives * stack[-1][2]:
            low, _, prev_samples, prev_positives = stack.pop()
            samples = samples + prev_samples
            positives = positives + prev_positives
        stack.append((low, high, samples, positives))
    return pa.table(list(zip(*stack)), schema=ordered.schema)


def fit_isotonic(scored: DataFrame) -> DataFrame:
    """Fit a calibration curve to rows with a 0/1 ``label`` and a ``score`` in [0, 1].

    Scores are rounded to nine decimals. The curve is constant within a pool and outside the
    observed score range, and linearly interpolated between pools. Empty input gives an empty curve.
    """
    pools = (
        scored.groupBy(F.round("score", SCORE_DECIMALS).alias("low"))
        .agg(F.count("*").alias("samples"), F.sum("label").alias("positives"))
        .withColumn("high", F.col("low"))
    )
    for bands in RANGE_BANDS:
        ranges = pools.withColumn(
            "range", F.expr(f"{_band_index_sql('low')} DIV {bands}")
        ).groupBy("range")
        pools = ranges.applyInArrow(_pool_adjacent_violators, _POOL_SCHEMA)
    window_sql = "OVER (PARTITION BY range ORDER BY low)"
    return (
        pools.selectExpr(
            "*",
            "positives / samples AS risk",
            f"{_band_index_sql('low')} DIV {NUM_BANDS} AS range",
        )
        .selectExpr(
            "*",
            f"if(row_number() {window_sql} = 1, 0D, low) AS start",
            f"lead(struct(low, risk)) {window_sql} AS next",
        )
        .selectExpr("""stack(2, start, if(next IS NULL, 1D, high), risk, risk, samples,
                                high, next.low, risk, next.risk, 0L)
                       AS (low, high, low_risk, high_risk, samples)""")
        .where("high IS NOT NULL")
    )


def apply_curve(scored: DataFrame, curve: DataFrame) -> DataFrame:
    """Add ``risk`` by interpolating the curve at each ``score``; null if the curve is empty."""
    segments_by_band = (
        curve.withColumn(
            "_band",
            F.expr(
                f"explode(sequence({_band_index_sql('low')}, {_band_index_sql('high')}))"
            ),
        )
        .groupBy("_band")
        .agg(
            F.expr("collect_list(struct(low, high, low_risk, high_risk)) AS _segments")
        )
    )
    banded = scored.withColumn("_band", F.expr(_band_index_sql("score")))
    fraction = "coalesce(try_divide(score - _own.low, _own.high - _own.low), 0)"
    return (
        lookup_join(banded, materialize(segments_by_band), "_band", "left")
        .withColumn(
            "_own",
            F.expr("array_max(filter(_segments, segment -> segment.low <= score))"),
        )
        .withColumn(
            "risk",
            F.expr(f"_own.low_risk + {fraction} * (_own.high_risk - _own.low_risk)"),
        )
        .select(*scored.columns, "risk")
    )
