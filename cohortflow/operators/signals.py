"""Checking and shaping fixed-length EEG recordings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.schemas import SIGNAL_CLASSES, SIGNAL_LENGTH
from cohortflow.sources.screening import ValidationResult

# The shapes in which perceptrons, convolutional and recurrent networks take a recording.
LAYOUTS = {
    "flat": "readings",
    "channel_first": "array(readings)",
    "time_first": "transform(readings, reading -> array(reading))",
}


def _defect_reason(labelled: bool, length: int) -> Column:
    # NaN is the largest float, and a search that finds nothing gives null if it met a null.
    not_finite = """array_max(readings) >= float('inf')
                    OR array_contains(readings, float('-inf')) IS NOT FALSE"""
    tests = {
        "unreadable": "readings IS NULL",
        "wrong_length": f"size(readings) <> {length}",
        "bad_reading": not_finite,
    }
    if labelled:
        tests["bad_class"] = f"(y BETWEEN 1 AND {len(SIGNAL_CLASSES)}) IS NOT TRUE"
    cases = " ".join(f"WHEN {test} THEN '{reason}'" for reason, test in tests.items())
    return F.expr(f"CASE {cases} END")


def filter_complete_segments(
    segments: DataFrame, length: int = SIGNAL_LENGTH
) -> DataFrame:
    """Keep the segments that can be scored: those with exactly ``length`` finite readings."""
    return segments.where(_defect_reason(False, length).isNull())


def label_segments(segments: DataFrame, length: int = SIGNAL_LENGTH) -> DataFrame:
    """Keep the complete segments of a known class, replacing ``y`` by a ``label`` from 0."""
    usable = segments.where(_defect_reason(True, length).isNull())
    return usable.withColumn("label", F.expr("y - 1")).drop("y")


def filter_unusable_segments(
    segments: DataFrame, *, labelled: bool = True, length: int = SIGNAL_LENGTH
) -> DataFrame:
    """Keep the segments that cannot be trained on (or scored, if not ``labelled``), with why."""
    return segments.withColumn("reason", _defect_reason(labelled, length)).where(
        "reason IS NOT NULL"
    )


def prepare_signals(segments: DataFrame, *layouts: str) -> ValidationResult:
    """Label the usable segments and replace their readings by one column per layout."""
    if unknown := set(layouts) - set(LAYOUTS):
        raise ValueError(
            f"unknown layout {sorted(unknown)}; choose from {list(LAYOUTS)}"
        )
    shaped = {layout: F.expr(LAYOUTS[layout]) for layout in layouts}
    return ValidationResult(
        accepted=label_segments(segments).withColumns(shaped).drop("readings"),
        rejected=filter_unusable_segments(segments),
    )
