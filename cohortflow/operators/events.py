"""Row-level filters and projections on the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codes import has_prefix
from cohortflow.functions.numbers import finite_or_null, is_finite


def project_events(events: DataFrame) -> DataFrame:
    """Select the columns used for analysis, replacing NaN and infinite values with null."""
    value = finite_or_null(F.col("event_value")).alias("event_value")
    return events.select("patient_id", "event_id", "event_date", value)


def filter_category(events: DataFrame, *prefixes: str) -> DataFrame:
    """Keep the events whose code starts with one of the prefixes."""
    return events.where(has_prefix(F.col("event_id"), *prefixes))


def drop_missing_values(events: DataFrame) -> DataFrame:
    """Drop the events whose value is null, NaN or infinite."""
    return events.where(is_finite(F.col("event_value")))


def filter_usable_events(events: DataFrame) -> DataFrame:
    """Keep the events usable as features: those with a non-null code and a finite value."""
    return drop_missing_values(events).where("event_id IS NOT NULL")
