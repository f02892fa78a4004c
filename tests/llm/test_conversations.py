"""Tests for conversation repair against a reference search. All chat turns are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.llm import conversations, dawg
from cohortflow.llm.dawg import EditCosts, SuffixDawg
from cohortflow.llm.tables import TABLE_SCHEMAS
from cohortflow.sources.tables import from_records
from tests.llm.plain_repair import find_min_cost_repair, compute_reference_audits
from tests.llm.support import with_conflicting_columns
from tests.support import NO_BROADCASTS, collect_sorted_rows, settings

EDGE_CASE_ROWS = [
    *((1, None, "assistant", "First?"), (1, 5, None, "No role."), (1, 9, "user", None)),
    *(
        (2, None, None, None),
        (3, 0, "user", ""),
        (3, 1, "assistant", " \t\r\n\x0b\x0c"),
    ),
    *(
        (4, 0, "user", "Twice."),
        (4, 0, "user", "Twice."),
        (4, 0, "assistant", "Twice."),
    ),
    *(
        (5, 1, "user", "b."),
        (5, 1, "user", "a."),
        (5, 1, "", "c."),
        (6, -3, "system", "Alone."),
    ),
    *(
        (7, 0, "supervisor", "中文 🙂! \n"),
        (7, 1, "User", "Ok. "),
        (7, 2, "agent", "\x00."),
    ),
    *(
        (8, 0, "user", "long " * 400_000 + "?"),
        (8, 1, "assistant", ". " * 400_000 + "cut"),
    ),
    *((None, 0, "user", "Whose?"), (None, 2**62, "user", "Nobody's.")),
]


def build_suffix_dawg(signatures, costs=EditCosts()):
    terminal_costs = np.tile(costs.at_the_end(), (len(signatures), 1))
    return SuffixDawg(pa.array(signatures), terminal_costs, costs)


def generate_conversations(turn_counts, seed=0):
    rng = random.Random(seed)
    roles = ["system", "user", "assistant", "tool"]
    return [
        (
            conv_id,
            turn + (rng.random() < 0.1),
            roles[1 + turn % 2] if rng.random() < 0.7 else rng.choice(roles),
            rng.choice(["", "Again.", f"Cut {turn}", *[f"Line {turn}."] * 5]),
        )
        for conv_id, num_turns in enumerate(turn_counts)
        for turn in range(num_turns)
    ]


def create_conversations_df(spark, rows):
    return from_records(spark, rows, TABLE_SCHEMAS["conversations"]).repartition(3)


def test_all_short_signatures_match_reference_min_cost_repair():
    signatures = [
        "".join(s) for size in range(5) for s in product(dawg.SYMBOLS, repeat=size)
    ]
    graph = build_suffix_dawg([signature[::-1] for signature in signatures])
    audits, exit_states = graph.follow(dawg.START)
    for signature, costs, audit, state in zip(
        signatures, graph.costs, audits.to_pylist(), exit_states
    ):
        faults = [
            "blank" if s == "-" else "truncated" if s.isupper() else None
            for s in signature
        ]
        expected = find_min_cost_repair(
            [(symbol.lower(), "") for symbol in signature], faults
        )
        assert (costs[dawg.START], audit + dawg.CLOSING_EDITS[state]) == expected[
            :2
        ], signature


def test_common_suffixes_share_dawg_nodes():
    signatures = ["uaua", "suaua", "ua", "U-ua", "uaua", "uau"]
    suffixes = {
        signature[start:] for signature in signatures for start in range(len(signature))
    }
    assert (
        len(build_suffix_dawg([signature[::-1] for signature in signatures]))
        == len(suffixes)
        == 10
    )


def test_audit_reports_match_reference(spark):
    rows = generate_conversations([1 + n % 9 for n in range(300)])
    assert collect_sorted_rows(
        conversations.audit_conversations(create_conversations_df(spark, rows))
    ) == compute_reference_audits(rows)


@pytest.mark.parametrize("segment_rows", [1, 7])
def test_skewed_conversation_is_repaired_in_segments(spark, segment_rows):
    rows = (
        generate_conversations([200, *[8] * 45], seed=1)
        + [(0, 100, "user", "Stuck.")] * 40
    )
    with settings(
        spark, {**NO_BROADCASTS, "spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        report_df = conversations.audit_conversations(
            create_conversations_df(spark, rows), segment_rows=segment_rows
        )
        assert collect_sorted_rows(report_df) == compute_reference_audits(rows)


def test_audit_handles_edge_cases_conflicting_columns_and_empty_conversations(spark):
    turns_df = with_conflicting_columns(
        create_conversations_df(spark, EDGE_CASE_ROWS)
    ).selectExpr("*", "1 segment", "1 fault")
    expected_ids_df = spark.createDataFrame([(1,), (99,), (99,)], "conv_id long")
    report_df = conversations.audit_conversations(turns_df, expected_ids_df)
    assert collect_sorted_rows(report_df) == compute_reference_audits(
        EDGE_CASE_ROWS, [99]
    )
    assert conversations.audit_conversations(turns_df.limit(0)).isEmpty()


def test_repaired_turns_record_edit_and_source_turn(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello!"),
        (1, 3, "user", "Why?"),
        (1, 4, "user", "Because"),
        (1, 5, "user", "Why?"),
    ]
    report_df, turns_df = conversations.repair_conversations(
        create_conversations_df(spark, rows)
    )
    assert collect_sorted_rows(report_df) == [(1, 1, 0, 1, 1, 3, 13, "KIKKRD")]
    assert collect_sorted_rows(turns_df) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "", "I", None),
        (1, 2, "assistant", "Hello!", "K", 2),
        (1, 3, "user", "Why?", "K", 3),
        (1, 4, "assistant", "Because", "R", 4),
    ]
    free_delete_result = conversations.repair_conversations(
        create_conversations_df(spark, rows), EditCosts(delete=0)
    )
    assert (
        free_delete_result.report.first()[-2:] == (0, "DDDDD")
        and free_delete_result.turns.isEmpty()
    )
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)
