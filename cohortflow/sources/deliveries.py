"""Validate raw CSV deliveries from sites line by line before loading them.

A field is either free of commas and double quotes, or fully quoted with inner quotes doubled.
Nothing is trimmed, and an empty field is null. Lines are validated independently, so an unclosed
quote never affects the next line. Spark's CSV reader is not used because it repairs malformed
quoting and parses numbers and dates leniently, whereas such lines must be rejected with a reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.barriers import optimization_barrier
from cohortflow.functions.dates import parse_date
from cohortflow.functions.numbers import parse_number
from cohortflow.operators.ordering import add_file_order_row_number
from cohortflow.sources.screening import ValidationResult

# The schema of each feed, in field order.
FEEDS = {
    "events": {
        "patient_id": "bigint",
        "event_id": "string",
        "event_description": "string",
        "event_date": "date",
        "event_value": "double",
    },
    "mortality": {"patient_id": "bigint", "death_date": "date", "death_label": "int"},
}
# Rejection reasons, in the order the checks run.
REJECTION_REASONS = ("bad_fields", "bad_patient", "bad_date", "bad_value")

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def add_file_metadata(text_df: DataFrame, feed: str) -> DataFrame:
    """Select ``file_name, feed, arrived_at, line_text`` from a batch or streaming text source."""
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}; choose from {list(FEEDS)}")
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        f"'{feed}' AS feed",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS arrived_at",
        "value AS line_text",
    )


def read_delivered_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read delivered files as a table of raw lines, with ``line_id`` ascending in each file."""
    return add_file_order_row_number(
        add_file_metadata(spark.read.text(path), feed), "line_id"
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"))
    unquoted = F.transform(
        quoted, lambda field: F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), unquoted
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``fields`` and ``verdict``: header, accepted, or a rejection reason."""
    field_count_cases = " ".join(
        f"WHEN '{feed}' THEN {len(fields)}" for feed, fields in FEEDS.items()
    )
    # Both feeds start with the patient id and end with the date followed by the value or label.
    date = F.expr("element_at(fields, -2)")
    value = F.expr("element_at(fields, -1)")
    is_valid_value = F.when(
        F.expr("feed = 'events'"), parse_number(value).isNotNull()
    ).otherwise(value.rlike(r"\A\d{1,9}\z"))
    status = (
        F.when(F.expr("startswith(line_text, 'patient_id,')"), "header")
        .when(
            F.expr(f"(size(fields) = CASE feed {field_count_cases} END) IS NOT TRUE"),
            "bad_fields",
        )
        .when(~F.expr("fields[0]").rlike(r"\A\d{1,18}\z"), "bad_patient")
        .when((date != "") & parse_date(date).isNull(), "bad_date")
        .when((value != "") & ~is_valid_value, "bad_value")
        .otherwise("accepted")
    )
    with_fields = lines.withColumn(
        "fields", optimization_barrier(_split_fields(F.col("line_text")))
    )
    return with_fields.withColumn("verdict", optimization_barrier(status))


def parse_feed(lines: DataFrame, feed: str) -> ValidationResult:
    """Parse the lines of one feed, skipping headers.

    Accepted rows have the feed's typed fields in place of ``line_text``. Rejected lines are
    returned unchanged, with an added ``reason`` column.
    """
    validated = validate_lines(lines.where(F.col("feed") == feed))
    cast_exprs = [
        f"try_cast(nullif(get(fields, {index}), '') AS {data_type}) AS {name}"
        for index, (name, data_type) in enumerate(FEEDS[feed].items())
    ]
    return ValidationResult(
        accepted=validated.where("verdict = 'accepted'").selectExpr(
            "* EXCEPT (line_text, fields, verdict)", *cast_exprs
        ),
        rejected=validated.where(f"verdict IN {REJECTION_REASONS}").selectExpr(
            "* EXCEPT (fields, verdict)", "verdict AS reason"
        ),
    )
