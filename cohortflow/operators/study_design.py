"""Cohort attrition and parameter sensitivity reports for feature building."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codes import CATEGORIES, has_prefix
from cohortflow.operators.cohorts import COHORTS
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.timeline import WINDOW_DAYS, observed_events

NUM_STAGES = 7


def cohort_attrition(
    labelled_events: DataFrame, feature_map: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count the events and patients remaining per cohort after each stage of feature building.

    Stage 0 includes all events. Later stages cumulatively require (1) an event date and an index
    date, (2) a date on or before the index date, (3) a date in the observation window, (4) a code
    and a value, (5) a known category and (6) a feature map entry. Empty stages report zeros.
    """
    last_stage_sql = f"""
        CASE WHEN time_difference IS NULL THEN 0
             WHEN time_difference < 0 THEN 1
             WHEN time_difference > {window_days} THEN 2
             WHEN event_id IS NULL OR event_value IS NULL THEN 3
             WHEN NOT categorised THEN 4
             WHEN idx IS NULL THEN 5
             ELSE 6 END"""
    stage_counts_sql = ", ".join(
        f"count_if(last_stage >= {stage})" for stage in range(NUM_STAGES)
    )
    counts_by_patient = (
        lookup_join(labelled_events, feature_map, "event_id", "left")
        .withColumn("categorised", has_prefix(F.col("event_id"), *CATEGORIES))
        .withColumn("last_stage", F.expr(last_stage_sql))
        .groupBy("patient_id", "label")
        .agg(F.expr(f"array({stage_counts_sql}) AS survivors"))
    )
    zero_counts = labelled_events.sparkSession.range(
        len(COHORTS), numPartitions=1
    ).selectExpr("int(id) AS label", f"array_repeat(0L, {NUM_STAGES}) AS survivors")
    return (
        counts_by_patient.drop("patient_id")
        .unionByName(zero_counts)
        .selectExpr(
            f"array{COHORTS}[label] AS cohort",
            "posexplode(survivors) AS (stage, events)",
        )
        .groupBy("cohort", "stage")
        .agg(
            F.expr("sum(events) AS event_rows"),
            F.expr("count_if(events > 0) AS patients"),
        )
    )


def window_sweep(
    events: DataFrame,
    deaths: DataFrame,
    gaps: Sequence[int] = (0, 30, 90),
    windows: Sequence[int] = (365, 1000, 2000),
) -> DataFrame:
    """Compute count-profile dataset statistics for each combination of gap and window.

    All settings share one shuffle by using one count column per setting for each patient and code.
    """
    settings = dict(enumerate(product(gaps, windows)))
    min_gap = min(gaps)
    candidates = observed_events(
        events, deaths, min_gap, max(gaps) - min_gap + max(windows)
    )

    def window_count_sql(gap: int, window: int) -> str:
        return f"count_if(time_difference - label * {gap - min_gap} BETWEEN 0 AND {window})"

    patient_code_counts = candidates.groupBy("patient_id", "label", "event_id").agg(
        *(
            F.expr(f"{window_count_sql(*setting)} AS kept{i}")
            for i, setting in settings.items()
        )
    )
    # Rows with an event_id are totals per code; the others are totals per patient.
    totals = patient_code_counts.groupingSets(
        [["patient_id", "label"], ["event_id"]], "patient_id", "label", "event_id"
    ).agg(
        *(F.expr(f"sum(kept{i}) AS events{i}") for i in settings),
        *(F.expr(f"count_if(kept{i} > 0) AS cells{i}") for i in settings),
    )
    stats_sql = ", ".join(
        f"""struct(
            {gap} AS gap_days,
            {window} AS window_days,
            coalesce(sum(events{i}) FILTER (WHERE event_id IS NULL), 0) AS event_rows,
            count_if(event_id IS NULL AND events{i} > 0) AS samples,
            count_if(label = 1 AND events{i} > 0) AS dead_samples,
            count_if(event_id IS NOT NULL AND events{i} > 0) AS features,
            coalesce(sum(cells{i}) FILTER (WHERE event_id IS NULL), 0) AS feature_cells)"""
        for i, (gap, window) in settings.items()
    )
    return totals.agg(F.expr(f"array({stats_sql}) AS datasets")).selectExpr(
        "inline(datasets)"
    )
