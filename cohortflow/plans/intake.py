"""Data ingestion: parse landing files, audit their quality, and merge them into stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import parse_date
from cohortflow.functions.numbers import finite_or_null
from cohortflow.jobs import maintenance, patients
from cohortflow.operators import quality
from cohortflow.sources.deliveries import FEEDS, validate_lines, parse_feed
from cohortflow.sources.patients import PatientStore
from cohortflow.sources.tables import (
    load_event_log,
    load_stays,
    load_table,
    repartition_small_scan,
)
from cohortflow.workspace import materialize, get_run_folder


def _load_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, "landing_lines"))


def _read_feed(
    lines: DataFrame, feed: str, output: str | None, strict: bool
) -> DataFrame:
    parsed = parse_feed(lines, feed)
    parsed.quarantine(
        output or get_run_folder(lines.sparkSession, f"{feed}_quarantine")
    )
    accepted = parsed.strict() if strict else parsed.accepted
    return accepted.select("line_id", *FEEDS[feed])


def read_events(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return valid incoming events. Malformed lines are quarantined, and raise if ``strict``."""
    return _read_feed(_load_landing_lines(spark, data_dir), "events", output, strict)


def read_mortality(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return valid incoming deaths. Malformed lines are quarantined, and raise if ``strict``."""
    return _read_feed(_load_landing_lines(spark, data_dir), "mortality", output, strict)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date (null if invalid) of each landing line with a date field."""
    return (
        validate_lines(_load_landing_lines(spark, data_dir))
        .where("verdict NOT IN ('header', 'bad_fields')")
        .selectExpr("line_id", "element_at(fields, -2) AS date_text")
        .withColumn("parsed_date", parse_date(F.col("date_text")))
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landing file's lines by validation status and report any file it duplicates."""
    return quality.landing_file_audit(_load_landing_lines(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per event category that feature engineering would drop or double-count."""
    return quality.event_quality_report(*load_event_log(spark, data_dir))


def visit_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stays and subjects that would break or bias a visit-sequence dataset."""
    outcomes = load_table(spark, data_dir, "subject_outcomes")
    return quality.visit_integrity_report(*load_stays(spark, data_dir), outcomes)


def append_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each landing file to the event store exactly once and return monthly counts."""
    store = maintenance.append_events(
        load_table(spark, data_dir, "patient_events"),
        _load_landing_lines(spark, data_dir),
        output or get_run_folder(spark, "event_store"),
    )
    month_sql = "coalesce(left(string(event_date), 7), 'undated') AS event_month"
    return (
        store.read("events")
        .groupBy(F.expr(month_sql))
        .agg(
            F.expr("count(*) AS event_rows"),
            F.expr("count(source_file) AS appended_rows"),
            F.expr("count(DISTINCT patient_id) AS patients"),
        )
    )


def compact_event_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the landing files, compact the store, replay the files, and return stored events."""
    output = output or get_run_folder(spark, "event_store")
    events = load_table(spark, data_dir, "patient_events")
    lines = _load_landing_lines(spark, data_dir)
    maintenance.append_events(events, lines, output)
    maintenance.compact_event_store(spark, output)
    stored_events = maintenance.append_events(events, lines, output).read("events")
    finite_value = finite_or_null(F.col("event_value"))
    return stored_events.select(*FEEDS["events"]).withColumn(
        "event_value", finite_value
    )


def upsert_mortality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming death records into the registry and return each row with its change type."""
    registry = maintenance.upsert_mortality(
        load_table(spark, data_dir, "mortality_events"),
        _load_landing_lines(spark, data_dir),
        output or get_run_folder(spark, "death_registry"),
    )
    initial_snapshot = registry.read(0).selectExpr(
        "patient_id", "struct(death_date) AS at_start"
    )
    change_kind_sql = """
        CASE WHEN at_start IS NULL THEN 'inserted'
             WHEN death_date <=> at_start.death_date THEN 'unchanged'
             ELSE 'updated' END"""
    joined = registry.read().join(initial_snapshot, "patient_id", "left")
    return joined.selectExpr(
        "patient_id", "death_date", f"{change_kind_sql} AS change_kind"
    )


def refresh_count_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored code counts inserted, updated or deleted by incoming events and deaths."""
    return maintenance.refresh_count_features(
        *load_event_log(spark, data_dir),
        _load_landing_lines(spark, data_dir),
        output or get_run_folder(spark, "feature_store"),
    )


def extend_codemap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the training split's new ICD roots to the stored code map and return the updated map."""
    return maintenance.extend_codemap(
        load_table(spark, data_dir, "icd_code_map"),
        load_table(spark, data_dir, "diagnoses_icd").where("data_split = 'train'"),
        output or get_run_folder(spark, "codemap"),
    ).read()


def notified_timelines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return relabelled events from a bucketed store for patients with incoming death records."""
    store = PatientStore(spark, output or get_run_folder(spark, "patient_store"))
    store.append(0, *load_event_log(spark, data_dir))
    events, deaths = (
        materialize(parse_feed(_load_landing_lines(spark, data_dir), feed).accepted)
        for feed in FEEDS
    )
    store.append(1, events, deaths)
    return patients.build_patient_timelines(store, deaths)
