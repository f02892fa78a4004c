"""Key, join and materialisation helpers shared by the corpus operators.

Most results depend only on a row's text, so they are computed once per distinct text and joined
back on its digest. This makes duplicates cheap and avoids mismatches from null or duplicate ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.joins import salted_join
from cohortflow.session import SHUFFLE_PARTITIONS
from cohortflow.workspace import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SEPARATORS = r"[\x20\x09-\x0D]+"


def sanitise_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def text_digest() -> Column:
    """Return the first 16 bytes of the sanitised text's SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(sanitise_text(), 256), 1, 32)).alias("digest")


def normalise_whitespace(text: Column) -> Column:
    """Collapse runs of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, _SEPARATORS, " "))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, up to 64 MB each by default.
    """
    if not spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None):
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, "2m")


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and clean up the upstream shuffle files.

    Spark otherwise retains those files, which can be as large as the corpus, until garbage
    collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def add_working_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns, renaming the input columns by position to avoid name collisions."""
    positional_names = [f"_{index}" for index in range(len(rows.columns))]
    return rows.select("*", *working_columns.values()).toDF(
        *positional_names, *working_columns
    )


def positional_column_name(rows: DataFrame, name: str) -> str:
    """Return the name that :func:`add_working_columns` assigns to a column of ``rows``."""
    return f"_{[column.lower() for column in rows.columns].index(name)}"


def restore_columns(
    working_df: DataFrame, rows: DataFrame, **new_columns: Column
) -> DataFrame:
    """Undo :func:`add_working_columns` and append ``new_columns``, replacing same-named columns."""
    original_columns = [
        F.col(f"_{index}").alias(name)
        for index, name in enumerate(rows.columns)
        if name.lower() not in new_columns
    ]
    return working_df.select(
        *original_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing same-named columns."""
    working_df = add_working_columns(rows, fields=struct)
    field_names = working_df.schema["fields"].dataType.names
    return restore_columns(
        working_df, rows, **{name: F.col("fields")[name] for name in field_names}
    )


def join_on_text_digest(documents: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join a table with one row per text ``digest``, salting skewed keys."""
    joined = salted_join(
        add_working_columns(documents, digest=text_digest()),
        lookup_df,
        ["digest"],
        "left",
    )
    new_columns = {name: F.col(name) for name in lookup_df.columns if name != "digest"}
    return restore_columns(joined, documents, **new_columns)


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``doc_id, label`` row per document whose valid (0 or 1) labels all agree."""
    return (
        labels.select("doc_id", F.col(column).cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )
