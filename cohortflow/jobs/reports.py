"""Descriptive reports on the dead and alive cohorts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.cohorts import (
    COHORTS,
    cohort_statistics,
    patient_summary,
    summary_and_code_counts,
    top_codes,
)
from cohortflow.sources.catalog import create_temp_views, register_tables
from cohortflow.sources.delimited import read_events, read_mortality, write_delimited
from cohortflow.sources.extracts import read_event_log
from cohortflow.workspace import ScratchScope, materialize, run_concurrently

# Statistics per metric report, in output column order, and the report name per code category.
METRIC_REPORTS = {
    "event_count": ("avg", "min", "max"),
    "encounter_count": ("avg", "median", "min", "max"),
    "record_length": ("avg", "median", "min", "max"),
}
CODE_REPORTS = {"DIAG": "common_diag", "LAB": "common_lab", "DRUG": "common_med"}


def _build_report_tables(
    statistics: DataFrame, codes: DataFrame
) -> dict[str, DataFrame]:
    """Map each report's output folder name to a small DataFrame of its rows."""
    reports = {}
    for cohort in COHORTS:
        for metric, stats in METRIC_REPORTS.items():
            row = statistics.where(f"metric = '{metric}' AND cohort = '{cohort}'")
            reports[f"{metric}_{cohort}"] = row.selectExpr(
                *(f"{stat}_value" for stat in stats)
            )
        for category, report in CODE_REPORTS.items():
            category_codes = codes.where(
                f"category = '{category}' AND cohort = '{cohort}'"
            )
            sorted_codes = category_codes.coalesce(1).sortWithinPartitions("code_rank")
            reports[f"{report}_{cohort}"] = sorted_codes.selectExpr(
                "event_id", "event_rows"
            )
    return reports


def _compute_summary_tables(events: DataFrame, deaths: DataFrame) -> list[DataFrame]:
    """Register temp views and materialize cohort statistics and top codes, parsing events once."""
    spark = events.sparkSession
    create_temp_views(events, deaths)
    with ScratchScope(spark) as scratch:
        patients, codes = summary_and_code_counts(events, deaths)
        summaries = [cohort_statistics(patients), top_codes(codes)]
        materialized = run_concurrently(
            spark, [partial(materialize, df) for df in summaries]
        )
        return [scratch.keep(df) for df in materialized]


def cohort_report(
    spark: SparkSession, events: str, deaths: str, output: str
) -> DataFrame:
    """Write each cohort's record statistics and most frequent codes from headerless CSV.

    Writes twelve CSV folders named ``<report>_<cohort>`` and returns the same values as
    ``report, cohort, item, amount``. The inputs stay registered as temp views for further SQL.
    """
    statistics, codes = _compute_summary_tables(
        read_events(spark, events), read_mortality(spark, deaths)
    )
    run_concurrently(
        spark,
        [
            partial(write_delimited, df, f"{output}/{folder}")
            for folder, df in _build_report_tables(statistics, codes).items()
        ],
    )

    reported = tuple(
        (metric, stat) for metric, stats in METRIC_REPORTS.items() for stat in stats
    )
    values = [
        F.expr(f"double({stat}_value) AS {stat}")
        for stat in ("avg", "median", "min", "max")
    ]
    metric_rows = statistics.unpivot(["metric", "cohort"], values, "item", "amount")
    code_rows = codes.replace(CODE_REPORTS, subset=["category"]).selectExpr(
        "category AS report",
        "cohort",
        "event_id AS item",
        "double(event_rows) AS amount",
    )
    return (
        metric_rows.where(f"(metric, item) IN {reported}")
        .withColumnRenamed("metric", "report")
        .unionByName(code_rows)
    )


def event_statistics(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the min, max and mean event count, encounter count and record length per cohort."""
    summary = patient_summary(*read_event_log(spark, input_folder))
    return cohort_statistics(summary).drop("median_value")


def cohort_sql(
    spark: SparkSession,
    events: str,
    deaths: str,
    statement: str,
    *,
    header: bool = False,
) -> DataFrame:
    """Run SQL over ``all_events``, ``deaths``, ``dead_events`` and ``alive_events`` from CSV."""
    register_tables(spark, events, deaths, header=header)
    return spark.sql(statement)
