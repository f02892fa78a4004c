"""Build encoded, chronological visit sequences from admissions and diagnoses.

Tables are joined only within the same ``data_split``. A subject's visits are ordered by admission
time (nulls last), then by ``hadm_id``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.codes import icd9_root
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.ordering import add_row_number

RollUp = Callable[[Column], Column]

STAY_KEYS = ["data_split", "hadm_id"]
SUBJECT_KEYS = ["data_split", "subject_id"]
BATCH_SIZE = 32
# Maximum chunk sizes. Large arrays are sorted in chunks and concatenated only at the end.
PIECE_DIAGNOSES = 65_536
PIECE_VISITS = 1024


def _count_code_usage(diagnoses: DataFrame, roll_up: RollUp) -> DataFrame:
    """Count rows per code first, so that the roll-up runs once per distinct code."""
    return (
        diagnoses.groupBy("icd9_code")
        .agg(F.expr("count(*) AS code_rows"), F.expr("min(row_id) AS first_row_id"))
        .withColumn(
            "icd_root", F.explode(F.array_compact(F.array(roll_up(F.col("icd9_code")))))
        )
    )


def rollup_counts(diagnoses: DataFrame, roll_up: RollUp = icd9_root) -> DataFrame:
    """Return each code's ICD root, with diagnosis counts per code and per root."""
    code_counts = _count_code_usage(diagnoses, roll_up)
    root_counts = code_counts.groupBy("icd_root").agg(
        F.expr("sum(code_rows) AS root_rows")
    )
    return code_counts.join(root_counts, "icd_root").select(
        "icd9_code", "icd_root", "code_rows", "root_rows"
    )


def _count_root_usage(diagnoses: DataFrame, roll_up: RollUp) -> DataFrame:
    return (
        _count_code_usage(diagnoses, roll_up)
        .groupBy("icd_root")
        .agg(
            F.expr("min(first_row_id) AS first_row_id"),
            F.expr("sum(code_rows) AS diagnosis_rows"),
        )
    )


def build_codemap(diagnoses: DataFrame, roll_up: RollUp = icd9_root) -> DataFrame:
    """Assign each ICD root a zero-based index in order of first appearance."""
    indexed = add_row_number(
        _count_root_usage(diagnoses, roll_up), "idx", ["first_row_id", "icd_root"]
    )
    return indexed.select("icd_root", "idx", "first_row_id", "diagnosis_rows")


def codemap_width(codemap: DataFrame) -> int:
    """Return the vector size needed to hold every index in the code map."""
    return codemap.selectExpr("coalesce(max(idx) + 1, 0)").first()[0]


def unmapped_roots(
    diagnoses: DataFrame, codemap: DataFrame, roll_up: RollUp = icd9_root
) -> DataFrame:
    """Index unmapped roots by first appearance, starting after the code map's highest index."""
    unmapped = _count_root_usage(diagnoses, roll_up).join(
        codemap, "icd_root", "left_anti"
    )
    sort_keys = ["first_row_id", "icd_root"]
    return add_row_number(
        unmapped, "idx", sort_keys, start=codemap_width(codemap)
    ).select("icd_root", "idx")


def _index_diagnoses(
    diagnoses: DataFrame, codemap: DataFrame, roll_up: RollUp
) -> DataFrame:
    with_roots = diagnoses.withColumn("icd_root", roll_up(F.col("icd9_code")))
    return lookup_join(
        with_roots, codemap.select("icd_root", "idx"), "icd_root", "left"
    )


def coded_diagnoses(
    diagnoses: DataFrame, codemap: DataFrame, roll_up: RollUp = icd9_root
) -> DataFrame:
    """Return the stay keys, ``row_id`` and ``idx`` of diagnoses whose root is in the code map."""
    indexed = _index_diagnoses(diagnoses, codemap, roll_up)
    return indexed.where("idx IS NOT NULL").select(*STAY_KEYS, "row_id", "idx")


def _concat_pieces(column: str) -> Column:
    return F.expr(
        f"flatten(sort_array(collect_list(struct(piece, {column}))).{column}) AS {column}"
    )


def encode_visits(
    admissions: DataFrame,
    diagnoses: DataFrame,
    codemap: DataFrame,
    roll_up: RollUp = icd9_root,
) -> DataFrame:
    """Add each admission's ``codes`` in file order, keeping duplicates.

    ``dropped`` counts unmapped diagnoses. Diagnoses are sorted in chunks by ``row_id`` range, so a
    very large stay is distributed across many tasks.
    """
    sorted_codes_sql = (
        "sort_array(collect_list(if(idx IS NULL, NULL, struct(row_id, idx))))"
    )
    stay_codes = (
        _index_diagnoses(diagnoses, codemap, roll_up)
        .groupBy(*STAY_KEYS, F.expr(f"row_id DIV {PIECE_DIAGNOSES} AS piece"))
        .agg(
            F.expr(f"{sorted_codes_sql}.idx AS codes"),
            F.expr("count_if(idx IS NULL) AS dropped"),
        )
        .groupBy(STAY_KEYS)
        .agg(_concat_pieces("codes"), F.expr("sum(dropped) AS dropped"))
    )
    return admissions.join(stay_codes, STAY_KEYS, "left").withColumns(
        {
            "codes": F.expr("coalesce(codes, array())"),
            "dropped": F.expr("coalesce(dropped, 0)"),
        }
    )


def multi_hot_visits(
    admissions: DataFrame,
    diagnoses: DataFrame,
    codemap: DataFrame,
    roll_up: RollUp = icd9_root,
) -> DataFrame:
    """Add ``hot_idxs``, the sorted nonzero indices of each admission's multi-hot vector.

    Indices are deduplicated before the shuffle, so a stay's array is bounded by the code map size.
    ``dropped`` counts unmapped diagnoses.
    """
    stay_codes = (
        _index_diagnoses(diagnoses, codemap, roll_up)
        .groupBy(STAY_KEYS)
        .agg(
            F.expr("sort_array(collect_set(idx)) AS hot_idxs"),
            F.expr("count_if(idx IS NULL) AS dropped"),
        )
    )
    return (
        admissions.join(stay_codes, STAY_KEYS, "left")
        .withColumn("hot_idxs", F.expr("coalesce(hot_idxs, array())"))
        .fillna({"dropped": 0})
    )


def add_visit_number(admissions: DataFrame) -> DataFrame:
    """Add ``visit_no``, numbering each subject's admissions chronologically from 1."""
    sort_keys = [F.asc_nulls_last("admittime"), "hadm_id"]
    numbered = add_row_number(
        admissions, "visit_no", sort_keys, within=SUBJECT_KEYS, start=1
    )
    return numbered.withColumn("visit_no", F.expr("int(visit_no)"))


def collect_visits_in_time_order(codes: str) -> Column:
    """Aggregate the ``codes`` arrays of a group of admissions into one chronological list."""
    visit_struct_sql = (
        f"struct(admittime IS NULL AS undated, admittime, hadm_id, {codes})"
    )
    return F.expr(f"sort_array(collect_list({visit_struct_sql})).{codes}")


def build_sequence_pieces(visits: DataFrame, codes: str = "codes") -> DataFrame:
    """Group visits into bounded chunks by ``visit_no``, with ``piece`` as the zero-based index."""
    return visits.groupBy(
        *SUBJECT_KEYS, F.expr(f"(visit_no - 1) DIV {PIECE_VISITS} AS piece")
    ).agg(
        F.expr(f"sort_array(collect_list(struct(visit_no, {codes}))).{codes} AS visits")
    )


def merge_pieces(chunks: DataFrame) -> DataFrame:
    """Merge chunks into ``visit_count`` and ``visits`` per subject, keeping subject-level columns.

    Each output row holds a subject's full history, so this should be the last step.
    """
    subject_cols = [
        column for column in chunks.columns if column not in ("piece", "visits")
    ]
    return chunks.groupBy(subject_cols).agg(
        F.expr("sum(size(visits)) AS visit_count"), _concat_pieces("visits")
    )


def visit_sequences(visits: DataFrame, codes: str = "codes") -> DataFrame:
    """Return each subject's ``visit_count`` and ``visits``. Requires a ``visit_no`` column."""
    return merge_pieces(build_sequence_pieces(visits, codes))


def attach_labels(subjects: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``label`` from each subject's first outcome row, or null if there is none."""
    labels = outcomes.groupBy(SUBJECT_KEYS).agg(
        F.expr("min_by(mortality, row_id) AS label")
    )
    return subjects.join(labels, SUBJECT_KEYS, "left")


def feature_dimension(
    admissions: DataFrame,
    diagnoses: DataFrame,
    codemap: DataFrame,
    roll_up: RollUp = icd9_root,
) -> DataFrame:
    """Return the training feature dimension and per-split statistics to size a sequence model."""
    stay_stats = (
        _index_diagnoses(diagnoses, codemap, roll_up)
        .groupBy(STAY_KEYS)
        .agg(
            F.expr("max(idx) AS top_idx"),
            F.expr("count(idx) AS known_codes"),
            F.expr("count_if(idx IS NULL) AS unknown_codes"),
        )
    )
    code_aggs = [
        F.expr("max(top_idx) AS top_idx"),
        F.expr("coalesce(sum(known_codes), 0) AS known_codes"),
        F.expr("coalesce(sum(unknown_codes), 0) AS unknown_codes"),
    ]
    subject_stats = (
        admissions.join(stay_stats, STAY_KEYS, "left")
        .groupBy(SUBJECT_KEYS)
        .agg(
            F.expr("count(*) AS stays"),
            F.expr("count_if(top_idx IS NULL) AS blank"),
            *code_aggs,
        )
    )
    split_stats = subject_stats.groupBy("data_split").agg(
        F.expr("count(*) AS subjects"),
        F.expr("sum(stays) AS visits"),
        F.expr("max(stays) AS max_visits"),
        *code_aggs,
        F.expr("sum(blank) AS empty_visits"),
    )
    return split_stats.selectExpr(
        "data_split",
        "coalesce(max(if(data_split = 'train', top_idx + 1, NULL)) OVER (), 0) AS num_features",
        "* EXCEPT (data_split, top_idx)",
    )


def pad_visit_batches(
    visits: DataFrame, codes: str = "hot_idxs", batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch each split's subjects, sort each batch longest first, and pad to its maximum length.

    Requires a ``visit_no`` column. Returns each subject's ``visit_count``, ``batch_id``,
    ``batch_pos`` and ``padded``, the sequence right-padded with empty visits. Batch assignments
    are computed from the per-subject counts only.
    """
    visit_counts = visits.groupBy(SUBJECT_KEYS).agg(F.expr("count(*) AS stays"))
    batch_window = Window.partitionBy("data_split", "batch_id").orderBy(
        F.desc("stays"), "subject_id"
    )
    batch_assignments = (
        add_row_number(
            visit_counts, "subject_no", ["subject_id"], within=["data_split"]
        )
        .withColumn("batch_id", F.expr(f"subject_no DIV {batch_size}"))
        .withColumns(
            {
                "batch_pos": F.row_number().over(batch_window) - 1,
                "missing": F.first("stays").over(batch_window) - F.col("stays"),
            }
        )
    )
    return (
        visit_sequences(visits, codes)
        .join(batch_assignments, SUBJECT_KEYS)
        .withColumn(
            "padded", F.expr("concat(visits, array_repeat(array(), int(missing)))")
        )
        .drop("subject_no", "stays", "missing", "visits")
    )
