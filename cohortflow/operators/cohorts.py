"""Assignment of patients to the dead and alive cohorts, and per-cohort statistics.

A patient is in the dead cohort if they have any death record, regardless of its date or label. Rows
with a null patient id belong to neither cohort.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.codes import CATEGORIES, event_category, has_prefix
from cohortflow.operators.events import filter_category
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.ordering import add_row_number
from cohortflow.workspace import materialize

# Cohort names, in label order.
COHORTS = ("alive", "dead")
METRICS = ("event_count", "encounter_count", "record_length")
TOP_CODES = 5

_ACTIVITY_AGG_EXPRS = (
    "sum(coded_events) AS event_count",
    "count(event_date) AS encounter_count",
    "min(event_date) AS first_date",
    "max(event_date) AS last_date",
    "datediff(max(event_date), min(event_date)) AS record_length",
)


def deduplicate_deaths(deaths: DataFrame) -> DataFrame:
    """Deduplicate death records to one row per patient, with the earliest ``death_date`` if any."""
    return (
        deaths.where("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.expr("min(death_date) AS death_date"))
    )


def _dead_cohort(deaths: DataFrame) -> DataFrame:
    return deduplicate_deaths(deaths).selectExpr("patient_id", "'dead' AS cohort")


def dead_events(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Return the events of patients with a death record."""
    return lookup_join(events, _dead_cohort(deaths), "patient_id", "left_semi")


def alive_events(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Return the events of patients without a death record."""
    patient_events = events.where("patient_id IS NOT NULL")
    return lookup_join(patient_events, _dead_cohort(deaths), "patient_id", "left_anti")


def with_cohort(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Add a ``cohort`` column, dropping rows with a null ``patient_id``."""
    patient_events = events.where("patient_id IS NOT NULL")
    joined = lookup_join(patient_events, _dead_cohort(deaths), "patient_id", "left")
    return joined.fillna({"cohort": "alive"})


def filter_cohort(labelled: DataFrame, cohort: str) -> DataFrame:
    """Filter a DataFrame with a 0/1 ``label`` to the ``'alive'`` or ``'dead'`` cohort."""
    if cohort not in COHORTS:
        raise ValueError(f"unknown cohort {cohort!r}; choose from {COHORTS}")
    return labelled.where(f"label = {COHORTS.index(cohort)}")


def union_cohorts(*cohorts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), cohorts
    )


def patient_activity(events: DataFrame) -> DataFrame:
    """Compute each patient's event count, encounter count, first and last date and record length.

    Events are pre-aggregated by patient and date to limit skew: each patient has at most one row
    per day.
    """
    daily_counts = (
        events.where("patient_id IS NOT NULL")
        .groupBy("patient_id", "event_date")
        .agg(F.expr("count(event_id) AS coded_events"))
    )
    return daily_counts.groupBy("patient_id").agg(*map(F.expr, _ACTIVITY_AGG_EXPRS))


def _add_cohort_to_summaries(summaries: DataFrame, deaths: DataFrame) -> DataFrame:
    """Add ``cohort`` to pre-aggregated rows, which can be joined without salting."""
    joined = summaries.join(_dead_cohort(deaths), "patient_id", "left")
    return joined.where("patient_id IS NOT NULL").fillna({"cohort": "alive"})


def patient_summary(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Return the cohort and activity metrics of each patient with at least one event."""
    activity = patient_activity(events)
    summary = _add_cohort_to_summaries(activity, deaths)
    return summary.select("patient_id", "cohort", *activity.columns[1:])


def patient_metrics(summary: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot a patient summary into ``cohort, metric, amount``."""
    return summary.unpivot("cohort", list(metrics), "metric", "amount")


def cohort_statistics(
    summary: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the count, min, max, mean and exact median of each metric per cohort.

    The median keeps a counter per distinct amount. Amounts are either day counts or sum to at most
    the number of events n, which keeps their cardinality below sqrt(2n).
    """
    return (
        patient_metrics(summary, metrics)
        .groupBy("metric", "cohort")
        .agg(
            F.expr("count(amount) AS patients"),
            F.expr("min(amount) AS min_value"),
            F.expr("max(amount) AS max_value"),
            F.expr("avg(amount) AS avg_value"),
            F.expr("median(amount) AS median_value"),
        )
    )


def code_counts(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Count the ``event_rows`` and ``patients`` of each diagnosis, drug and lab code per cohort.

    Events are pre-aggregated before the join to death records to limit skew: each patient has at
    most one row per code.
    """
    per_patient = (
        filter_category(events, *CATEGORIES).groupBy("patient_id", "event_id").count()
    )
    return (
        _add_cohort_to_summaries(per_patient, deaths)
        .groupBy("cohort", "event_id")
        .agg(F.expr("sum(count) AS event_rows"), F.expr("count(*) AS patients"))
    )


def summary_and_code_counts(
    events: DataFrame, deaths: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize :func:`patient_summary` and :func:`code_counts` in a single scan of the events.

    Use this for sources that are expensive to scan, such as text files. Grouping sets aggregate by
    (patient, date) and (patient, code) together, and only one row per patient and one per
    (cohort, code) is written.
    """
    grouping_sets = [("patient_id", "event_date"), ("patient_id", "event_id")]
    grouped_counts = (
        events.selectExpr(
            "patient_id", "event_date", "event_id", "event_id IS NOT NULL AS coded"
        )
        .groupingSets(grouping_sets, "patient_id", "event_date", "event_id")
        .agg(
            F.expr("count_if(coded) AS coded_events"),
            F.expr("grouping(event_id) = 1 AS by_day"),
        )
        .where(F.col("by_day") | has_prefix(F.col("event_id"), *CATEGORIES))
    )
    totals = materialize(
        _add_cohort_to_summaries(grouped_counts, deaths)
        .groupBy(
            F.expr("if(by_day, patient_id, NULL) AS patient_id"), "cohort", "event_id"
        )
        .agg(*map(F.expr, _ACTIVITY_AGG_EXPRS), F.expr("count(*) AS patients"))
    )
    code_totals = totals.where("patient_id IS NULL")
    return (
        totals.where("patient_id IS NOT NULL").drop("event_id", "patients"),
        code_totals.selectExpr(
            "cohort", "event_id", "event_count AS event_rows", "patients"
        ),
    )


def top_codes(counts: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """Return the top ``k`` codes by ``event_rows`` per cohort and category; break ties by code."""
    rank_window = Window.partitionBy("cohort", "category").orderBy(
        F.desc("event_rows"), "event_id"
    )
    return (
        counts.withColumn("category", event_category(F.col("event_id")))
        .withColumn("code_rank", F.row_number().over(rank_window))
        .where(f"code_rank <= {k}")
        .select("cohort", "category", "code_rank", "event_id", "event_rows")
    )


def top_events(cohort_events: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """Return the ``k`` most frequent codes per cohort and category; events require ``cohort``."""
    by_code = filter_category(cohort_events, *CATEGORIES).groupBy("cohort", "event_id")
    return top_codes(by_code.agg(F.expr("count(*) AS event_rows")), k)


def code_frequencies(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Rank every diagnosis, drug and lab code per cohort, with its prevalence among patients."""
    ranked = add_row_number(
        code_counts(events, deaths).withColumn(
            "category", event_category(F.col("event_id"))
        ),
        "code_rank",
        [F.desc("event_rows"), "event_id"],
        within=["cohort", "category"],
        start=1,
    )
    cohort_sizes = (
        _add_cohort_to_summaries(events.select("patient_id").distinct(), deaths)
        .groupBy("cohort")
        .agg(F.expr("count(*) AS cohort_size"))
    )
    return ranked.join(F.broadcast(cohort_sizes), "cohort").selectExpr(
        "cohort",
        "event_id",
        "category",
        "event_rows",
        "patients",
        "patients / cohort_size AS patient_share",
        "code_rank",
    )
