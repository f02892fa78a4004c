"""Data quality reports on records that feature building would drop, duplicate or mishandle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codes import event_category
from cohortflow.functions.numbers import is_finite
from cohortflow.operators.cohorts import deduplicate_deaths
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.ordering import add_row_number
from cohortflow.operators.sums import bounded_sums
from cohortflow.operators.visits import STAY_KEYS, SUBJECT_KEYS
from cohortflow.sources.deliveries import FEEDS, REJECTION_REASONS, validate_lines
from cohortflow.workspace import materialize


def event_quality_report(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Count incomplete, post-death and duplicate rows per event category.

    Duplicate detection compares descriptions by their 64-bit hash to avoid shuffling long strings.
    """
    # Grouping normalises doubles, so partition by the value's hash rather than the value itself.
    hashes = {
        "event_description": F.xxhash64("event_description"),
        "_hash": F.hash("event_value"),
    }
    hashed = events.withColumns(hashes)
    partition_cols = [
        "patient_id",
        "event_id",
        "event_description",
        "event_date",
        "_hash",
    ]
    flagged = lookup_join(
        hashed, deduplicate_deaths(deaths), "patient_id", "left"
    ).selectExpr(
        *partition_cols,
        "event_value",
        "event_date > death_date AS late",
        "1L AS copies",
    )
    distinct_rows = bounded_sums(flagged, "copies", partition_cols, source=hashed)
    default_category = F.expr("if(event_id IS NULL, 'missing', 'other')")
    return (
        distinct_rows.withColumn("valued", is_finite(F.col("event_value")))
        .groupBy(
            F.coalesce(event_category(F.col("event_id")), default_category).alias(
                "category"
            )
        )
        .agg(
            F.expr("sum(copies) AS event_rows"),
            F.expr("sum(if(patient_id IS NULL, copies, 0)) AS null_patient"),
            F.expr("sum(if(event_date IS NULL, copies, 0)) AS null_date"),
            F.expr("sum(if(valued, 0, copies)) AS missing_value"),
            F.expr("sum(if(late, copies, 0)) AS after_death"),
            F.expr("sum(copies - 1) AS repeated"),
        )
    )


def check_feature_map(feature_map: DataFrame) -> None:
    """Raise ``ValueError`` on duplicate indices or codes, which merge or duplicate features."""
    duplicate = (
        feature_map.selectExpr("explode(map('idx', string(idx), 'code', event_id))")
        .groupBy("key", "value")
        .count()
        .where("count > 1")
        .first()
    )
    if duplicate:
        raise ValueError(f"the feature map repeats {duplicate.key} {duplicate.value!r}")


def feature_map_coverage(events: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Classify each code as ``mapped``, ``unmapped`` or ``unused``, with row and patient counts."""
    check_feature_map(feature_map)
    usage = (
        events.where("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(
            F.expr("count(*) AS event_rows"),
            F.expr("count(DISTINCT patient_id) AS patients"),
        )
    )
    return usage.join(feature_map, "event_id", "full").selectExpr(
        "event_id",
        "idx",
        """CASE WHEN idx IS NULL THEN 'unmapped' WHEN event_rows IS NULL THEN 'unused'
                ELSE 'mapped' END AS status""",
        "coalesce(event_rows, 0) AS event_rows",
        "coalesce(patients, 0) AS patients",
    )


def _explode_findings(entities: DataFrame, id_col: str, **conditions: str) -> DataFrame:
    findings_sql = ", ".join(
        f"if({cond}, '{name}', NULL)" for name, cond in conditions.items()
    )
    return entities.selectExpr(
        f"explode(array({findings_sql})) AS finding",
        "data_split",
        f"{id_col} AS entity_id",
    ).where("finding IS NOT NULL")


def visit_integrity_report(
    admissions: DataFrame, diagnoses: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """List the stays and subjects that would break or bias a visit-sequence dataset."""
    stays = (
        admissions.selectExpr(*STAY_KEYS, "true AS is_admission")
        .unionByName(diagnoses.selectExpr(*STAY_KEYS, "false AS is_admission"))
        .groupBy(STAY_KEYS)
        .agg(
            F.expr("any(is_admission) AS admitted"),
            F.expr("any(NOT is_admission) AS diagnosed"),
        )
    )
    labels = outcomes.groupBy(SUBJECT_KEYS).agg(
        F.expr("any(mortality IN (0, 1)) AS labelled"),
        F.expr("min(mortality) < max(mortality) AS conflicting"),
    )
    subjects = (
        admissions.groupBy(SUBJECT_KEYS)
        .agg(F.expr("count(*) AS stays"), F.expr("count(DISTINCT admittime) AS times"))
        .join(labels, SUBJECT_KEYS, "left")
        .selectExpr("*", "count(*) OVER (PARTITION BY subject_id) AS splits")
    )
    stay_findings = _explode_findings(
        stays, "hadm_id", no_diagnoses="NOT diagnosed", no_admission="NOT admitted"
    )
    subject_findings = _explode_findings(
        subjects,
        "subject_id",
        no_label="labelled IS NOT TRUE",
        conflicting_labels="conflicting",
        unordered_visits="stays > 1 AND times < stays",
        several_splits="splits > 1",
    )
    return stay_findings.unionByName(subject_findings)


def _content_fingerprint() -> Column:
    """Aggregate numbered lines into a 128-bit fingerprint of their content and order."""
    hash_exprs = (f"bit_xor(xxhash64({seed}, line_no, digest))" for seed in (0, 1))
    return F.expr(f"array({', '.join(hash_exprs)})")


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Count each landing file's lines by validation result and link duplicates to their original.

    Files are compared by an incrementally aggregated fingerprint, so no task has to hold a whole
    file and only a digest of each line is shuffled.
    """
    file_keys = ["file_name", "feed"]
    line_digests = materialize(
        validate_lines(lines.where(F.col("feed").isin(*FEEDS))).selectExpr(
            *file_keys, "line_id", "verdict", "unhex(md5(line_text)) AS digest"
        )
    )
    file_stats = materialize(
        add_row_number(line_digests, "line_no", ["line_id"], within=file_keys)
        .groupBy(file_keys)
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(verdict = 'header') AS headers"),
            *(
                F.expr(f"count_if(verdict = '{v}') AS {v}")
                for v in (*REJECTION_REASONS, "accepted")
            ),
            F.expr("min(line_id) AS first_line"),
            _content_fingerprint().alias("fingerprint"),
        )
    )
    dedup_keys = ["feed", "line_count", "fingerprint"]
    originals = file_stats.groupBy(dedup_keys).agg(
        F.expr("min_by(file_name, first_line) AS original")
    )
    return lookup_join(file_stats, originals, dedup_keys).selectExpr(
        *file_stats.columns[:-2], "nullif(original, file_name) AS copy_of"
    )
