"""Build scaled features and sparse samples from observed events.

There are two profiles. The *count* profile counts every code and builds its vocabulary from the
data. The *typed* profile sums diagnoses and drugs, counts lab tests, and uses a supplied feature
map.

Features are long-format tables with ``patient_id, label, idx, feature_value``. Samples have one row
per patient with ``label``, ascending ``idxs`` and their ``vals``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codes import CATEGORIES
from cohortflow.operators.events import filter_category
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.ordering import add_row_number
from cohortflow.workspace import materialize


def count_events(events: DataFrame) -> DataFrame:
    """Compute ``event_count`` per patient and code."""
    return events.groupBy("patient_id", "event_id", "label").agg(
        F.expr("count(*) AS event_count")
    )


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """Index the codes from 0 in byte order, with ``patients`` and ``max_count`` per code."""
    code_stats = counts.groupBy("event_id").agg(
        F.expr("count(*) AS patients"), F.expr("max(event_count) AS max_count")
    )
    return add_row_number(code_stats, "idx", ["event_id"]).select(
        "event_id", "idx", "patients", "max_count"
    )


def count_features(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Index and scale counts; out-of-vocabulary codes get null ``idx`` and ``feature_value``."""
    return (
        lookup_join(
            counts,
            vocabulary.select("event_id", "idx", "max_count"),
            "event_id",
            "left",
        )
        .withColumn("feature_value", F.expr("event_count / max_count"))
        .drop("max_count")
    )


def map_features(df: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Replace ``event_id`` with its ``idx`` from the feature map, dropping unmapped codes."""
    return lookup_join(df, feature_map.select("event_id", "idx"), "event_id").drop(
        "event_id"
    )


def typed_amounts(events: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Return mapped events with ``idx`` and ``amount`` (1 for lab tests, else the event value)."""
    amounts = filter_category(events, *CATEGORIES).withColumn(
        "amount", F.expr("if(startswith(event_id, 'LAB'), 1D, event_value)")
    )
    return map_features(amounts, feature_map)


def typed_values(events: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Compute ``raw_value`` per patient and feature: a count for lab tests, otherwise a sum."""
    by_feature = typed_amounts(events, feature_map).groupBy(
        "patient_id", "idx", "label"
    )
    return by_feature.agg(F.expr("sum(amount) AS raw_value"))


def feature_maxima(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's signed maximum as ``max_value``, globally or per ``by`` group."""
    return values.groupBy(*by, "idx").agg(F.expr("max(raw_value) AS max_value"))


def max_normalize(values: DataFrame, maxima: DataFrame) -> DataFrame:
    """Add ``feature_value = raw_value / max_value``, or null if the maximum is zero or missing."""
    return (
        lookup_join(values, maxima, maxima.drop("max_value").columns, "left")
        .withColumn("feature_value", F.expr("try_divide(raw_value, max_value)"))
        .drop("max_value")
    )


def typed_features(events: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Build the typed profile's features, each scaled by its maximum in the input."""
    values = materialize(typed_values(events, feature_map))
    return max_normalize(values, materialize(feature_maxima(values)))


def build_sparse_vectors(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate non-null features into one sparse vector per patient and ``by`` group.

    Each patient has at most one entry per vector index, regardless of their event count.
    """
    return (
        features.where("feature_value IS NOT NULL")
        .groupBy(*by, "patient_id", "label")
        .agg(F.expr("sort_array(collect_list(struct(idx, feature_value))) AS pairs"))
        .selectExpr(
            *by,
            "patient_id",
            "label",
            "pairs.idx AS idxs",
            "pairs.feature_value AS vals"
        )
    )


def distinct_labels(labelled: DataFrame) -> DataFrame:
    """Give one ``patient_id, label`` row per patient."""
    return labelled.select("patient_id", "label").distinct()
