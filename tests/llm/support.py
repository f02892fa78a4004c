"""Synthetic text helpers and edge-case rows that every corpus operator must handle."""

import random
import re
import string

import pyarrow.parquet as pq

from cohortflow.sources.tables import from_records

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sha vel or ni pe dra so".split()
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "digest",
    "score",
    "fields",
    "node",
    "_0",
    "_key",
    "_salt",
    "leader",
    "cut",
    "a.b",
]


def generate_text(seed, n_words, syllables=_SYLLABLES):
    """Generate synthetic text. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return tokenize((text or "").translate(_ASCII_LOWERCASE_MAP))


EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c "),
    (1004, "one"),
    (1005, "  Two\tWORDS \n"),
    (1006, "ÄÖÜ straße nbsp 中文 🙂 nul\x00byte \x1f"),
    (1007, "12345 !!! 678"),
    (1008, generate_text("repeated row", 60)),
    (1008, generate_text("repeated row", 60)),
    (1009, generate_text("repeated id", 50)),
    (1009, generate_text("same id, other text", 50)),
    (None, generate_text("no id", 45)),
    (None, None),
    (-(2**63), generate_text("long", 60_000)),
    (2**63 - 1, "x" * 20_000),
]


def create_documents_df(spark, rows, n_partitions=3):
    return from_records(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result, replaced=()):
    """Assert that column names are unique and conflicting columns not ``replaced`` are intact."""
    assert len(set(result.column_names)) == len(result.column_names)
    for name in set(CONFLICTING_COLUMNS) - set(replaced):
        assert set(result[name].to_pylist()) == {"mine"}


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def find_component_ids(ids, edges):
    """Return the smallest non-null ID in each node's connected component. Edges index ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
