"""Reference implementation of conversation repair using uniform-cost search over edit scripts."""

import hashlib
import heapq
import re
from collections import defaultdict

WHITESPACE = " \t\n\x0b\x0c\r"


def find_min_cost_repair(rows, faults):
    """Return the cost, edit script and repaired ``(role, text)`` rows for one conversation."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(rows):
            edits.append((4, "D", 1, []))
            if faults[position] in (None, "truncated"):
                penalty, text = 3 * (faults[position] == "truncated"), rows[position][1]
                edits.append((penalty, "K", 1, [rows[position]]))
                edits += [
                    (3 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op, n_consumed, added in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + op,
                    position + n_consumed,
                    (*repaired, *added),
                ),
            )


def _detect_fault(row, previous_rows):
    if not row[1].strip(WHITESPACE):
        return "blank"
    if row in previous_rows:
        return "duplicate"
    return None if row[1].rstrip(WHITESPACE)[-1] in ".!?" else "truncated"


def compute_reference_audits(input_rows, expected_conv_ids=()):
    """Return the sorted audit report for ``(conv_id, turn, role, text)`` rows."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_conv_ids})
    report = []
    for conv_id, turn, role, text in input_rows:
        text_bytes = (text or "").encode()
        sort_key = (
            turn is not None,
            turn,
            role or "",
            text_bytes[:16],
            hashlib.sha256(text_bytes).digest(),
        )
        conversations[conv_id].append((*sort_key, text or ""))
    for conv_id, messages in conversations.items():
        rows = [(message[2], message[-1]) for message in sorted(messages)]
        turns = {message[1] for message in messages} - {None}
        faults = [_detect_fault(row, rows[:n]) for n, row in enumerate(rows)]
        role_transitions = [
            left[0][:1] + right[0][:1] for left, right in zip(rows, rows[1:])
        ]
        cost, edit_script, repaired = find_min_cost_repair(rows, faults)
        transcript = "\n".join(f"{role}:{text}" for role, text in repaired)
        report.append(
            (
                conv_id,
                max(turns) - min(turns) + 1 - len(turns) if turns else 0,
                *map(faults.count, ("blank", "duplicate", "truncated")),
                sum(
                    transition not in ("su", "ua", "au")
                    for transition in role_transitions
                ),
                cost,
                edit_script,
                hashlib.sha256(transcript.encode()).hexdigest(),
            )
        )
    return sorted(report, key=lambda row: (row[0] is not None, row[0]))
