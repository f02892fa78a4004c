"""Repair conversations into an optional system turn followed by user/assistant turn pairs.

Rows are validated once, and only their roles, faults and digests are passed downstream. The
distinct signatures of all conversations are sorted by suffix and range-partitioned, so each task
holds adjacent branches of one suffix-sharing graph (:mod:`cohortflow.llm.dawg`). Only the shared
path at a partition boundary is evaluated in both partitions. Texts are joined back at the end.

A long conversation is split into *segments* of bounded length, numbered from its end. Each segment
is summarised by its effect on the cost-to-go and the grammar state, so only a few numbers are
propagated between segments.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cohortflow.llm import dawg, frames
from cohortflow.llm.batches import to_record_batch, map_to_struct
from cohortflow.llm.dawg import CLOSING_EDITS, STATES, EditCosts
from cohortflow.llm.text import to_utf8_bytes
from cohortflow.operators.joins import lookup_join, salted_join
from cohortflow.operators.ordering import chunk_groups
from cohortflow.workspace import ScratchScope

SEGMENT_ROWS = 1024
FAULTS = ("blank", "duplicate", "truncated")
PREFIX_BYTES = 16

_SORT_COLUMNS = ["turn", "role", "opening", "digest", "serial"]
_SEGMENT_KEY = ["conversation", "segment"]
_UTTERANCE_KEY = ["conversation", "role", "digest"]


class RepairResult(NamedTuple):
    """One ``report`` row per conversation, and the ``turns`` of all repaired conversations."""

    report: DataFrame
    turns: DataFrame


def _select_turn_fields(conversations: DataFrame) -> DataFrame:
    """Select the required columns, wrapping the id in a struct for null-safe grouping and joins."""
    return conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        frames.sanitise_text("role").alias("role"),
        frames.sanitise_text().alias("text"),
        frames.text_digest(),
    )


def _flag_text_faults(turns: DataFrame) -> DataFrame:
    """Flag blank or truncated texts in ``fault`` and materialise the rows without ``text``."""
    fault_expr = r"""CASE WHEN NOT text RLIKE r'[^\x20\x09-\x0D]' THEN 'blank'
                     WHEN NOT text RLIKE r'[.!?][\x20\x09-\x0D]*+\z' THEN 'truncated' END"""
    return frames.materialise(
        turns.selectExpr(
            "* EXCEPT (text)",
            f"substring(binary(text), 1, {PREFIX_BYTES}) AS opening",
            "monotonically_increasing_id() AS serial",
            f"{fault_expr} AS fault",
        )
    )


def _segments(flagged_turns: DataFrame, segment_rows: int) -> DataFrame:
    """Materialise each segment with its sorted ``members``, role ``initials`` and ``signature``."""
    first_occurrences = flagged_turns.groupBy(_UTTERANCE_KEY).agg(
        F.expr("min(struct(turn, serial)).serial AS serial")
    )
    descending_order = [F.desc(name) for name in _SORT_COLUMNS]
    symbol_expr = """CASE WHEN member.fault IS NULL THEN member.initial
                     WHEN member.fault = 'truncated' THEN upper(member.initial) ELSE '-' END"""
    return frames.materialise(
        chunk_groups(
            flagged_turns,
            "segment",
            descending_order,
            within=["conversation"],
            size=segment_rows,
        )
        .join(
            first_occurrences.selectExpr("serial", "true AS is_first"), "serial", "left"
        )
        .withColumn(
            "fault", F.expr("if(is_first OR fault = 'blank', fault, 'duplicate')")
        )
        .withColumn(
            "initial",
            F.expr("if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"),
        )
        .groupBy(_SEGMENT_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*_SORT_COLUMNS, "initial", "fault"))
            ).alias("members")
        )
        .withColumn("initials", F.expr("concat_ws('', members.initial)"))
        .withColumn(
            "signature", F.expr(f"transform(reverse(members), member -> {symbol_expr})")
        )
        .withColumn("signature", F.concat_ws("", "signature"))
    )


def _with_repair_plans(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add ``dawg.PLAN`` fields, computed once per distinct ``tail`` and ``signature``."""
    join_keys = ["tail", "signature"]
    signatures = frames.materialise(segments.select(join_keys).distinct()).orderBy(
        join_keys
    )
    plan_fn = partial(dawg.plan_signatures, costs=costs)
    plan = map_to_struct(plan_fn, dawg.PLAN, F.col("signature"), F.col("tail"))
    return salted_join(
        segments,
        frames.materialise(frames.with_struct_fields(signatures, plan)),
        join_keys,
        "inner",
    )


def _prefix_scan_segments(
    effects: DataFrame,
    order: Column,
    initial: list[int],
    step: Callable[..., list[int]],
    output_column: str,
) -> DataFrame:
    """Compute an exclusive prefix scan of ``effect`` per conversation, combining with ``step``."""
    schema = effects.select(
        *_SEGMENT_KEY, F.lit(None).cast("array<long>").alias(output_column)
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_conversation = None
        for batch in batches:
            prefix_values = []
            for conversation, effect in zip(
                batch[0].to_pylist(), batch["effect"].to_pylist()
            ):
                if conversation != current_conversation:
                    current_conversation, acc = conversation, initial
                prefix_values.append(acc)
                acc = step(acc, effect)
            yield to_record_batch(
                {
                    **dict(zip(_SEGMENT_KEY, batch.columns)),
                    output_column: prefix_values,
                },
                arrow_schema,
            )

    ordered = effects.select(*_SEGMENT_KEY, "effect").repartition("conversation")
    ordered = ordered.sortWithinPartitions("conversation", order)
    return frames.materialise(ordered.mapInArrow(scan_partition, schema))


def _with_tail_costs(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each segment's ``tail``: the cost-to-go of all later segments, minus its minimum."""
    # A tail with zero cost in only one state yields the cost of the paths that exit in that state.
    forced_exit_tails = [
        [(state != exit_state) * dawg.INFINITE_COST // 2 for state in STATES]
        for exit_state in STATES
    ]
    exploded_tails = F.posexplode(
        F.lit(forced_exit_tails).cast("array<array<long>>")
    ).alias("way", "tail")
    transfer_matrices = (
        _with_repair_plans(segments.select("*", exploded_tails), costs)
        .groupBy(_SEGMENT_KEY)
        .agg(F.expr("sort_array(collect_list(struct(way, costs))).costs AS effect"))
    )

    def propagate_costs(tail: list[int], transfer_matrix: list[list[int]]) -> list[int]:
        cost_to_go = (np.transpose(transfer_matrix) + tail).min(axis=1)
        return (cost_to_go - cost_to_go.min()).tolist()

    return _prefix_scan_segments(
        transfer_matrices, F.asc("segment"), costs.at_the_end(), propagate_costs, "tail"
    )


def _with_entry_states(planned: DataFrame) -> DataFrame:
    """Compute each segment's ``entry``: its initial grammar state and preceding turn count."""

    def advance_state(entry: list[int], effect: list[list[int]]) -> list[int]:
        exit_state, n_turns = effect[entry[0]]
        return [exit_state, entry[1] + n_turns]

    effect_expr = "zip_with(exits, audits, (exit, audit) -> array(exit, length(replace(audit, 'D'))))"
    effects = planned.withColumn("effect", F.expr(effect_expr))
    return _prefix_scan_segments(
        effects, F.desc("segment"), [dawg.START, 0], advance_state, "entry"
    )


def _audit_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Materialise each segment with its ``state``, ``first_turn``, ``audit`` and ``cost``."""
    terminal_costs = F.lit(costs.at_the_end()).cast("array<long>")
    initial_entry = F.lit([dawg.START, 0])
    multi_segment_ids = segments.where("segment = 1").select("conversation")
    if multi_segment_ids.isEmpty():
        single_segments = segments.withColumns(
            {"tail": terminal_costs, "entry": initial_entry}
        )
        planned = _with_repair_plans(single_segments, costs)
    else:
        filter_multi_segment = partial(
            lookup_join, lookup=multi_segment_ids, on="conversation", how="semi"
        )
        tails = _with_tail_costs(
            filter_multi_segment(segments.select(*_SEGMENT_KEY, "signature")), costs
        )
        tail = F.coalesce("tail", terminal_costs)
        with_tails = segments.join(tails, _SEGMENT_KEY, "left").withColumn("tail", tail)
        planned = frames.materialise(_with_repair_plans(with_tails, costs))
        planned = planned.join(
            _with_entry_states(filter_multi_segment(planned)), _SEGMENT_KEY, "left"
        )
    closing_edits_expr = f"array{CLOSING_EDITS}[exits[state]]"
    return frames.materialise(
        planned.withColumn("entry", F.coalesce("entry", initial_entry)).selectExpr(
            *_SEGMENT_KEY,
            "members",
            "initials",
            "int(entry[0]) AS state",
            "bigint(entry[1]) AS first_turn",
            f"concat(audits[state], if(segment = 0, {closing_edits_expr}, '')) AS audit",
            "costs[state] - if(segment = 0, 0, tail[exits[state]]) AS cost",
        )
    )


def _build_report(audited_segments: DataFrame, flagged_turns: DataFrame) -> DataFrame:
    def concat_segments(column: str) -> Column:
        ordered = F.sort_array(F.collect_list(F.struct("segment", column)), asc=False)
        return F.concat_ws("", ordered[column])

    span_expr = "CAST(max(turn) AS decimal(20, 0)) - min(turn) + 1"
    gap_count = F.expr(
        f"try_cast(coalesce({span_expr} - count(DISTINCT turn), 0) AS long) AS gaps"
    )
    fault_counts = (
        F.expr(f"sum(size(filter(members.fault, f -> f = '{fault}'))) AS {fault}")
        for fault in FAULTS
    )
    illegal_count_expr = (
        "length(initials) - 1 - regexp_count(initials, 's(?=u)|u(?=a)|a(?=u)')"
    )
    return (
        audited_segments.groupBy("conversation")
        .agg(
            *fault_counts,
            F.sum("cost").alias("cost"),
            concat_segments("initials").alias("initials"),
            concat_segments("audit").alias("audit"),
        )
        .join(flagged_turns.groupBy("conversation").agg(gap_count), "conversation")
        .withColumn("illegal", F.expr(illegal_count_expr).cast("long"))
        .select("conversation.conv_id", "gaps", *FAULTS, "illegal", "cost", "audit")
    )


def _apply_edits(audited_segments: DataFrame, turns: DataFrame) -> DataFrame:
    """Apply each segment's edit script, alternating roles from the segment's entry state."""
    edits_expr = """flatten(zip_with(
                  regexp_extract_all(audit, 'I*[DKR]|I+', 0), members, (move, member) ->
                  transform(regexp_extract_all(move, '[IKR]', 0), edit -> struct(edit, member))))"""
    starts_with_system = "get(made, 0).edit = 'K' AND get(made, 0).member.initial = 's'"
    edits = (
        audited_segments.withColumn("made", F.expr(edits_expr))
        .withColumn(
            "shift", F.expr(f"int(state = {dawg.AFTER_USER} OR {starts_with_system})")
        )
        .selectExpr(
            "conversation", "first_turn", "shift", "posexplode(made) AS (place, one)"
        )
        .selectExpr(
            "conversation",
            "one.member.role",
            "one.member.digest",
            "one.edit",
            "first_turn + place AS turn",
            "if(one.edit = 'I', NULL, one.member.turn) AS source_turn",
            "if((place + shift) % 2 = 0, 'user', 'assistant') AS due",
        )
    )
    texts = turns.select(*_UTTERANCE_KEY, "text").dropDuplicates(_UTTERANCE_KEY)
    inserted_turns = edits.where("edit = 'I'").withColumn("text", F.lit(""))
    return (
        edits.where("edit != 'I'")
        .join(texts.hint("merge"), _UTTERANCE_KEY)
        .unionByName(inserted_turns)
        .selectExpr(
            "conversation.conv_id",
            "turn",
            "if(edit = 'K', role, due) AS role",
            "text",
            "edit",
            "source_turn",
        )
    )


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    segment_rows: int = SEGMENT_ROWS,
) -> RepairResult:
    """Detect faults in ``conv_id, turn, role, text`` rows and repair them at minimum edit cost.

    Each row is flagged with the first fault that applies: *blank* if it has no words, *duplicate*
    if its role and text appeared earlier in the conversation, or *truncated* if its last word does
    not end in ``.``, ``!`` or ``?``. Blank and duplicate rows are always deleted. Other rows may be
    kept, deleted or assigned a different role, and empty turns may be inserted, so that the role
    initials match ``(s?(ua)+)?``.

    The report contains ``conv_id``, ``gaps`` (the number of missing turn numbers), a count per
    fault, ``illegal`` (the number of invalid role transitions), ``cost`` and ``audit`` (the edit
    script, one letter per edit). Ties on cost go to the script that sorts first in ASCII order. The
    repaired turns contain ``conv_id``, ``turn`` (renumbered from 0), ``role``, ``text``, ``edit``
    and ``source_turn``. Neither result depends on ``segment_rows``.

    Null turn numbers sort first. Rows with the same turn number are ordered by role, text prefix
    and text digest, so a repeated row is flagged as a duplicate. A null role or text is treated as
    empty, and rows with a null id form one conversation. Texts are validated in full regardless of
    length. Other columns are ignored, and empty input gives empty results.
    """
    turns = _select_turn_fields(conversations)
    with ScratchScope(conversations.sparkSession) as scratch:
        flagged_turns = scratch.keep(_flag_text_faults(turns))
        audited_segments = scratch.keep(
            _audit_segments(_segments(flagged_turns, segment_rows), costs)
        )
    return RepairResult(
        _build_report(audited_segments, flagged_turns),
        _apply_edits(audited_segments, turns),
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, sha256``, hashing repaired turns as newline-separated ``role:text`` lines.

    Hashing is sequential, so each conversation is streamed through a single task, one batch at a
    time.
    """
    schema = turns.selectExpr("conv_id", "string(NULL) AS sha256").schema
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finalise_hashes(hashers: list[tuple]) -> pa.RecordBatch:
            digests = [hasher.hexdigest() for _, hasher in hashers]
            return to_record_batch(
                {"conv_id": [conv_id for conv_id, _ in hashers], "sha256": digests},
                arrow_schema,
            )

        pending = []
        for batch in batches:
            data, offsets = to_utf8_bytes(batch["line"])
            start_indices = np.flatnonzero(batch["turn"].to_numpy() == 0)
            continuation, *transcripts = np.split(data, offsets[start_indices])
            for _, hasher in pending:
                hasher.update(continuation)
            conv_ids = batch["conv_id"].take(start_indices).to_pylist()
            hashers = [*pending, *zip(conv_ids, map(hashlib.sha256, transcripts))]
            pending = hashers[-1:]
            yield finalise_hashes(hashers[:-1])
        yield finalise_hashes(pending)

    line_expr = r"concat(if(turn = 0, '', '\n'), role, ':', text) AS line"
    lines = turns.selectExpr("conv_id", "turn", line_expr).repartition("conv_id")
    return lines.sortWithinPartitions("conv_id", "turn").mapInArrow(
        hash_partition, schema
    )


def audit_conversations(
    conversations: DataFrame, expected: DataFrame | None = None, **options
) -> DataFrame:
    """Return the :func:`repair_conversations` report with an added ``repaired_sha256`` column.

    Any ``conv_id`` in ``expected`` that has no rows is also reported, with zero counts and an empty
    audit. A conversation with no turns left after repair gets the hash of the empty string.
    """
    report, turns = repair_conversations(conversations, **options)

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.selectExpr("struct(conv_id) AS conversation", "* EXCEPT (conv_id)")

    joined = with_join_key(report).join(
        with_join_key(transcript_digests(turns)), "conversation", "left"
    )
    if expected is not None:
        joined = joined.join(
            with_join_key(expected.select("conv_id")).distinct(), "conversation", "full"
        )
    return joined.selectExpr(
        "conversation.conv_id",
        *(f"if(audit IS NULL, 0, {name}) AS {name}" for name in report.columns[1:-1]),
        "coalesce(audit, '') AS audit",
        "coalesce(sha256, sha2('', 256)) AS repaired_sha256",
    )
