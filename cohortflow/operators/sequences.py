"""Visit sequences stored in bounded-size chunks, regardless of stay or patient history size.

A sequence is an ordered list of *cells*: a start marker for each visit, followed by one cell per
code in that visit. A *piece* is a fixed-size chunk of consecutive cells, stored as ``visits`` (one
code list per visit) and the corresponding ``stays``. Its ``continues`` flag is true if its first
code list continues the last visit of the previous piece.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.joins import lookup_join
from cohortflow.operators.ordering import chunk_groups
from cohortflow.operators.visits import STAY_KEYS, SUBJECT_KEYS

MAX_PIECE_CELLS = 16_384
PIECE_KEYS = [*SUBJECT_KEYS, "piece"]
PIECE_SCHEMA = (
    "subject_id bigint, piece bigint, continues boolean, "
    "stays array<struct<admittime: timestamp_ntz, hadm_id: bigint>>, visits array<array<bigint>>"
)


def build_sequence_cells(
    admissions: DataFrame, encoded_diagnoses: DataFrame
) -> DataFrame:
    """Build sequence cells from admissions and diagnoses that have a ``row_id`` and an ``idx``.

    Both columns are null in visit start markers. The join distributes large stays across tasks.
    """
    stays = admissions.select(*SUBJECT_KEYS, "hadm_id", "admittime")
    codes = lookup_join(
        encoded_diagnoses.select(*STAY_KEYS, "row_id", "idx"), stays, STAY_KEYS
    )
    return stays.unionByName(codes, allowMissingColumns=True)


def split_sequences(cells: DataFrame, max_cells: int = MAX_PIECE_CELLS) -> DataFrame:
    """Chunk cells into pieces, numbered from 0 in each sequence. Scans ``cells`` twice.

    ``max_cells`` bounds both the visits or codes per piece and the rows per aggregation group.
    """
    order_by = [F.asc_nulls_last("admittime"), "hadm_id", "row_id", "idx"]
    sorted_codes_sql = (
        "sort_array(collect_list(if(idx IS NULL, NULL, struct(row_id, idx))))"
    )
    visit_sql = "struct(admittime IS NULL AS undated, struct(admittime, hadm_id) AS stay, opens, codes)"
    return (
        chunk_groups(cells, "piece", order_by, within=SUBJECT_KEYS, size=max_cells)
        .repartition(*PIECE_KEYS)
        .groupBy(*PIECE_KEYS, "admittime", "hadm_id")
        .agg(
            F.expr(f"{sorted_codes_sql}.idx AS codes"),
            F.expr("bool_or(idx IS NULL) AS opens"),
        )
        .groupBy(PIECE_KEYS)
        .agg(F.expr(f"sort_array(collect_list({visit_sql})) AS parts"))
        .selectExpr(
            *PIECE_KEYS,
            "NOT parts[0].opens AS continues",
            "parts.stay AS stays",
            "parts.codes AS visits",
        )
    )


def explode_pieces(pieces: DataFrame) -> DataFrame:
    """Explode pieces back into cells, deriving each code's ``row_id`` from its position."""
    cells_sql = "if(continues AND pos = 0, part.visits, concat(array(bigint(NULL)), part.visits))"
    return (
        pieces.selectExpr("*", "posexplode(arrays_zip(stays, visits)) AS (pos, part)")
        .selectExpr(
            *PIECE_KEYS, "part.stays.*", f"posexplode({cells_sql}) AS (place, idx)"
        )
        .selectExpr(
            *SUBJECT_KEYS,
            "hadm_id",
            "admittime",
            "if(idx IS NULL, NULL, shiftleft(piece, 32) + place) AS row_id",
            "idx",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Merge each subject's pieces into ``visits`` and ``visit_count``, keeping subject columns.

    Each output row holds a full patient history, so this should be the last step.
    """
    subject_cols = [
        c for c in pieces.columns if c not in ("piece", "continues", "stays", "visits")
    ]
    is_start_sql = "(codes, n) -> n > 0 OR NOT part.continues"
    start_flags_sql = (
        f"flatten(transform(parts, part -> transform(part.visits, {is_start_sql})))"
    )
    starts_sql = f"array_compact(transform({start_flags_sql}, (opens, n) -> if(opens, n + 1, NULL)))"
    visit_slice_sql = (
        "slice(lists, first, coalesce(get(firsts, n + 1), size(lists) + 1) - first)"
    )
    return (
        pieces.groupBy(subject_cols)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(piece, continues, visits))) AS parts"
            )
        )
        .selectExpr(
            *subject_cols, "flatten(parts.visits) AS lists", f"{starts_sql} AS firsts"
        )
        .selectExpr(
            *subject_cols,
            "bigint(size(firsts)) AS visit_count",
            f"transform(firsts, (first, n) -> flatten({visit_slice_sql})) AS visits",
        )
    )
