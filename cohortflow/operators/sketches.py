"""Approximate cohort summaries using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codes import CATEGORIES, event_category
from cohortflow.operators.cohorts import TOP_CODES, patient_metrics, top_events
from cohortflow.operators.events import filter_category
from cohortflow.workspace import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2**14, with a standard error of 0.8% above that.
DISTINCT_SKETCH_BITS = 14
# The error in a code's count is less than 0.03% of its group's row count.
TRACKED_CODES = 10_000


def approx_cohort_quantiles(
    summary: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of each metric of a patient summary, per cohort."""
    fractions = ", ".join(f"{pct / 100}D" for pct in percentiles)
    estimates_sql = (
        f"percentile_approx(amount, array({fractions}), {QUANTILE_ACCURACY})"
    )
    pct_map_sql = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), {estimates_sql})"
    )
    return (
        patient_metrics(summary)
        .where("amount IS NOT NULL")
        .groupBy("cohort", "metric")
        .agg(F.expr("count(*) AS patients"), F.expr(f"{pct_map_sql} AS estimates"))
        .selectExpr("*", "explode(estimates) AS (pct, estimate)")
        .select("cohort", "metric", "pct", "patients", "estimate")
    )


def approx_encounter_counts(cohort_events: DataFrame) -> DataFrame:
    """Estimate distinct patients, encounters and codes per ``cohort`` and year.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect estimates.
    """
    # The sketch skips empty strings, so codes are hashed first.
    distinct_keys = {
        "patients": "patient_id",
        "encounters": "xxhash64(patient_id, event_date)",
        "codes": "if(event_id IS NULL, NULL, xxhash64(event_id))",
    }
    estimates = [
        F.expr(
            f"theta_sketch_estimate(theta_sketch_agg({key}, {DISTINCT_SKETCH_BITS})) AS {name}"
        )
        for name, key in distinct_keys.items()
    ]
    return (
        cohort_events.where("event_date IS NOT NULL")
        .groupBy("cohort", F.expr("year(event_date) AS event_year"))
        .agg(F.expr("count(*) AS event_rows"), *estimates)
    )


def approx_top_events(
    cohort_events: DataFrame, k: int = TOP_CODES, tracked_codes: int = TRACKED_CODES
) -> DataFrame:
    """Estimate the ``k`` most frequent codes per ``cohort`` and category.

    Ties are broken by ascending code. The sketch only reports codes whose frequency exceeds its
    error bound, so groups with an incomplete top ``k`` fall back to exact counts.
    """
    group_cols = ["cohort", "category"]
    top_k_sql = f"approx_top_k(event_id, {tracked_codes}, {tracked_codes})"
    ranked_sql = f"sort_array(transform({top_k_sql}, code -> struct(-code.count AS negated, code.item)))"
    covered_rows_sql = "aggregate(leaders, 0L, (total, code) -> total - code.negated)"
    sketches = materialize(
        filter_category(cohort_events, *CATEGORIES)
        .groupBy("cohort", event_category(F.col("event_id")).alias("category"))
        .agg(
            F.expr("count(*) AS group_rows"),
            F.expr(f"slice({ranked_sql}, 1, {k}) AS leaders"),
        )
        .withColumn(
            "settled", F.expr(f"size(leaders) = {k} OR {covered_rows_sql} = group_rows")
        )
    )
    estimates = (
        sketches.where("settled")
        .selectExpr("*", "posexplode(leaders) AS (place, leader)")
        .selectExpr(
            *group_cols,
            "place + 1 AS code_rank",
            "group_rows",
            "leader.item AS event_id",
            "-leader.negated AS estimate",
        )
    )
    incomplete_groups = sketches.where("NOT settled").select(*group_cols, "group_rows")
    if incomplete_groups.isEmpty():
        return estimates
    exact_counts = top_events(cohort_events, k).withColumnRenamed(
        "event_rows", "estimate"
    )
    return estimates.unionByName(exact_counts.join(incomplete_groups, group_cols))
