"""Register event and death files as tables and views for ad hoc SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow import schemas
from cohortflow.operators.cohorts import COHORTS, union_cohorts
from cohortflow.sources import files
from cohortflow.sources.delimited import CSV_READ_OPTIONS

# Maps each registered relation to its date column.
RELATIONS = {
    "all_events": "event_date",
    "deaths": "death_date",
    "dead_events": "event_date",
    "alive_events": "event_date",
}
# A view cannot detect skewed keys up front, so every patient is salted across this many buckets.
# Adaptive query execution further splits any partitions that are still too large.
VIEW_SALT_BUCKETS = 8


def _build_cohort_query(cohort: str, events_table: str, deaths_table: str) -> str:
    return f"""
        SELECT patient_id, event_id, event_date
        FROM (SELECT *, pmod(hash(event_id, event_date), {VIEW_SALT_BUCKETS}) AS salt FROM {events_table})
        LEFT {"SEMI" if cohort == "dead" else "ANTI"} JOIN (
            SELECT patient_id, explode(sequence(0, {VIEW_SALT_BUCKETS - 1})) AS salt FROM {deaths_table}
        ) USING (patient_id, salt)
        WHERE patient_id IS NOT NULL"""


def create_temp_views(events: DataFrame, deaths: DataFrame) -> None:
    """Create session-scoped views for both tables and each cohort, without reading any data."""
    events.createOrReplaceTempView("all_events")
    deaths.createOrReplaceTempView("deaths")
    for cohort in COHORTS:
        view = events.sparkSession.sql(
            _build_cohort_query(cohort, "all_events", "deaths")
        )
        view.createOrReplaceTempView(f"{cohort}_events")


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _check_replaceable(spark: SparkSession, tables: Sequence[str]) -> None:
    """Require existing tables to be external, since dropping a managed table deletes its files."""
    for table in filter(spark.catalog.tableExists, tables):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")


def register_tables(
    spark: SparkSession,
    events_path: str,
    deaths_path: str,
    *,
    header: bool = False,
    namespace: str | None = None,
) -> None:
    """Register ``all_events`` and ``deaths`` as external CSV tables, plus a view per cohort.

    Existing definitions in ``namespace`` (the current database by default) are replaced; the files
    are never modified. The definitions are visible to all sessions in the application, and to later
    applications if the catalog is persistent. Unparseable fields are null. Files added later are
    visible to new sessions, and to existing sessions after ``REFRESH TABLE``.
    """
    namespace = namespace or spark.catalog.currentDatabase()
    events, deaths, *_ = (_quote_identifier(namespace, name) for name in RELATIONS)
    sources = {
        events: (events_path, schemas.EVENTS),
        deaths: (deaths_path, schemas.DEATHS),
    }
    for path, schema in sources.values():
        # Fail fast on a missing folder, before any existing definitions are dropped.
        spark.read.csv(path, schema)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)}")
    _check_replaceable(spark, list(sources))
    for table, (path, schema) in sources.items():
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        options = {"header": str(header), **CSV_READ_OPTIONS}
        location = files.qualify_path(spark, path)
        fields = StructType.fromDDL(schema)
        spark.catalog.createTable(table, location, "csv", fields, **options)
    for cohort in COHORTS:
        view = _quote_identifier(namespace, f"{cohort}_events")
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {_build_cohort_query(cohort, events, deaths)}"
        )
    if namespace == spark.catalog.currentDatabase():
        # A temporary view would shadow the catalog relation with the same name.
        for name in RELATIONS:
            spark.catalog.dropTempView(name)


def describe_relations(spark: SparkSession) -> DataFrame:
    """Return the row count, patient count and date range of each registered relation."""
    return spark.sql(
        " UNION ALL ".join(f"""SELECT '{name}' AS relation_name, count(*) AS row_count,
                       count(DISTINCT patient_id) AS patients,
                       min({date_col}) AS first_date, max({date_col}) AS last_date
                FROM {name}""" for name, date_col in RELATIONS.items())
    )


def describe_patients(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each patient's ``cohort``, ``rows``, ``codes`` and ``last_date`` from the views."""
    views = (
        spark.table(_quote_identifier(namespace, f"{cohort}_events")).withColumn(
            "cohort", F.lit(cohort)
        )
        for cohort in COHORTS
    )
    return (
        union_cohorts(*views)
        .groupBy("patient_id", "cohort")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("event_id").alias("codes"),
            F.max("event_date").alias("last_date"),
        )
    )
