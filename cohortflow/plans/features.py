"""Feature engineering stages, from index dates to sparse vectors."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import cohorts, features, study_design, timeline
from cohortflow.operators.ordering import sort_rows
from cohortflow.operators.sampling import train_test_split
from cohortflow.operators.timeline import GAP_DAYS, WINDOW_DAYS
from cohortflow.sources import exports
from cohortflow.sources.delimited import write_delimited
from cohortflow.sources.tables import load_event_log, load_table, write_folder
from cohortflow.workspace import materialize, get_run_folder


def _load_observed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.observed_events(*load_event_log(spark, data_dir))


def _materialize_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.count_events(_load_observed_events(spark, data_dir)))


def _build_typed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feature_map = load_table(spark, data_dir, "event_feature_map")
    return features.typed_features(_load_observed_events(spark, data_dir), feature_map)


def index_dates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap_days: int = GAP_DAYS,
) -> DataFrame:
    """Return each patient's label and index (prediction) date, and write the dates as CSV."""
    patient_index_dates = materialize(
        timeline.index_dates(*load_event_log(spark, data_dir), gap_days)
    )
    exports.write_index_dates(
        patient_index_dates, output or get_run_folder(spark, "index_dates")
    )
    return patient_index_dates


def date_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's observation window bounds and days of overlap with their history."""
    events, deaths = load_event_log(spark, data_dir)
    windows = timeline.add_window_start(timeline.index_dates(events, deaths))
    overlap_sql = (
        "datediff(least(index_date, last_date), greatest(window_start, first_date)) + 1"
    )
    return windows.join(
        cohorts.patient_activity(events), "patient_id", "left"
    ).selectExpr(
        "patient_id",
        "window_start",
        "index_date",
        f"if(index_date IS NULL OR first_date IS NULL, 0, greatest({overlap_sql}, 0)) AS covered_days",
    )


def attach_index_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its patient's index date and add the difference in days."""
    events, deaths = load_event_log(spark, data_dir)
    return timeline.attach_index_date(
        events, materialize(timeline.index_dates(events, deaths))
    ).select("patient_id", "event_id", "event_date", "index_date", "time_difference")


def label_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add each event's label and days before the index date, and write partitioned by cohort."""
    output = output or get_run_folder(spark, "label_events")
    labelled = timeline.label_events(*load_event_log(spark, data_dir), reused=True)
    with_cohort = labelled.selectExpr("*", f"array{cohorts.COHORTS}[label] AS cohort")
    write_delimited(
        with_cohort, output, by=["cohort"], order_by=["patient_id", "event_id"]
    )
    return labelled


def observation_window(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap_days: int = GAP_DAYS,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the events in each patient's observation window and write them as CSV."""
    labelled = timeline.label_events(
        *load_event_log(spark, data_dir), gap_days, reused=True
    )
    windowed = timeline.filter_observation_window(labelled, window_days).drop("label")
    exports.write_windowed_events(
        windowed, output or get_run_folder(spark, "observation_window")
    )
    return windowed


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label of each patient who has an event eligible for feature engineering."""
    return features.distinct_labels(_load_observed_events(spark, data_dir))


def build_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each observed code's index and maximum count for scaling, and write them as text."""
    vocabulary = features.build_vocabulary(
        features.count_events(_load_observed_events(spark, data_dir))
    )
    exports.write_vocabulary(vocabulary, output or get_run_folder(spark, "vocabulary"))
    return vocabulary


def count_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index and scale windowed event counts per patient and code, and write them as CSV."""
    counts = _materialize_event_counts(spark, data_dir)
    scaled = features.count_features(counts, features.build_vocabulary(counts))
    write_delimited(
        scaled.select("patient_id", "idx", "feature_value"),
        output or get_run_folder(spark, "count_features"),
        order_by=["patient_id", "idx"],
    )
    return scaled.select(
        "patient_id", "event_id", "idx", "event_count", "feature_value"
    )


def train_fitted_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build count features with the vocabulary and scaling fitted on the training split only.

    The fitted vocabulary and maxima are saved as Parquet so they can be applied to new data.
    """
    output = output or get_run_folder(spark, "fitted_vocabulary")
    counts = train_test_split(_materialize_event_counts(spark, data_dir))
    vocabulary = features.build_vocabulary(counts.where("data_split = 'train'"))
    write_folder(vocabulary, output)
    return features.count_features(
        counts, spark.read.schema(vocabulary.schema).parquet(output)
    ).select(
        "patient_id",
        "event_id",
        "label",
        "event_count",
        "data_split",
        "idx",
        "feature_value",
    )


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index windowed event counts using the supplied feature map, dropping unmapped codes."""
    counts = features.count_events(_load_observed_events(spark, data_dir))
    mapped = features.map_features(
        counts, load_table(spark, data_dir, "event_feature_map")
    )
    return mapped.select("patient_id", "idx", "event_count")


def max_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed feature before and after scaling by its maximum over all patients."""
    return _build_typed_features(spark, data_dir).select(
        "patient_id", "idx", "raw_value", "feature_value"
    )


def typed_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return scaled diagnosis sums, drug sums and lab counts per patient, and write them as CSV."""
    scaled = max_normalize(spark, data_dir)
    exports.write_typed_features(
        scaled, output or get_run_folder(spark, "typed_features")
    )
    return scaled


def sort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the scaled typed features for export, by patient ID and then feature index."""
    scaled = _build_typed_features(spark, data_dir).select(
        "patient_id", "idx", "feature_value"
    )
    return sort_rows(scaled, "patient_id", "idx")


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's typed features as a labelled sparse vector."""
    return features.build_sparse_vectors(_build_typed_features(spark, data_dir))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and patients remaining per cohort after each feature engineering stage."""
    labelled = timeline.label_events(*load_event_log(spark, data_dir))
    return study_design.cohort_attrition(
        labelled, load_table(spark, data_dir, "event_feature_map")
    )


def window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dataset size and class balance for three prediction gaps and three window lengths."""
    return study_design.window_sweep(*load_event_log(spark, data_dir))
