"""Minimum-cost edits that make conversation signatures match the role grammar, using a DAWG.

A *signature* has one symbol per conversation row, in reverse order. Each node of the directed
acyclic word graph (DAWG) consists of a symbol and its successor node, so conversations with a
common suffix share that suffix's nodes. The graph is minimised from the end, one level at a time.
For each node and grammar state, the cost-to-go and the first move of the optimal *audit* (edit
script) are computed once; the rest of the script comes from the successor node.

Role initials must match the grammar ``(s?(ua)+)?``. Each state allows either user or assistant
next, never both, so an audit's letters (Keep, Rerole, Delete, Insert) fully determine the repair.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from cohortflow.llm import text
from cohortflow.llm.batches import Columns, as_lists, lengths_to_offsets, concat_ranges

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: expected role initial, next state, and inserts needed to reach an accept state.
EXPECTED_ROLES = "uuau"
NEXT_STATES = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
CLOSING_EDITS = ("", "II", "I", "")
# A row's role initial ("o" for other roles), upper case if truncated; "-" if it must be deleted.
SYMBOLS = "suaoSUAO-"
# Each move consumes one row. Three inserts would only add a cycle. No move is a prefix of another,
# so breaking cost ties in this order yields the edit script that sorts first in ASCII order.
EDIT_SEQUENCES = sorted(
    "I" * n_inserts + edit for n_inserts in range(3) for edit in "DKR"
)
INFINITE_COST = 1 << 50
# Indexed by a signature's entry state: the cost-to-go, the edit script and the exit state.
PLAN = "costs array<long>, audits array<string>, exits array<int>"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit (Keep is free), and the penalty for retaining a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insert must cost something, and no edit less than nothing"
            )

    def at_the_end(self) -> list[int]:
        """Return each state's terminal cost: the cost-to-go when no rows remain."""
        return [len(inserts) * self.insert for inserts in CLOSING_EDITS]

    def _outcome(self, symbol: str, state: int, move: str) -> tuple[int, int]:
        cost = self.insert * move.count("I")
        for _ in move[:-1]:
            state = NEXT_STATES[state]
        if move.endswith("D"):
            return cost + self.delete, state
        cost += self.truncated * symbol.isupper()
        if move.endswith("R") and symbol != "-":
            return cost + self.rerole, NEXT_STATES[state]
        if symbol.lower() == EXPECTED_ROLES[state]:
            return cost, NEXT_STATES[state]
        return (
            cost if (symbol.lower(), state) == ("s", START) else INFINITE_COST
        ), AFTER_SYSTEM

    def move_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and state transition tables, indexed by symbol, state and move."""
        outcomes = [
            self._outcome(*args) for args in product(SYMBOLS, STATES, EDIT_SEQUENCES)
        ]
        return tuple(
            np.transpose(outcomes).reshape(
                2, len(SYMBOLS), len(STATES), len(EDIT_SEQUENCES)
            )
        )


@dataclass(frozen=True)
class _DawgLevel:
    """The nodes at one distance from the end, and the signatures that pass through them."""

    signatures: np.ndarray
    nodes: np.ndarray
    best_move: np.ndarray
    next_state: np.ndarray


class SuffixDawg:
    """A suffix-sharing DAWG of signatures, each with a *tail* (cost-to-go after its last row)."""

    def __init__(self, signatures: pa.Array, tails: np.ndarray, costs: EditCosts):
        signature_bytes, self._offsets = text.to_utf8_bytes(signatures)
        symbols = np.array([SYMBOLS.find(chr(byte)) for byte in range(256)])[
            signature_bytes
        ]
        move_costs, transitions = costs.move_tables()
        lengths, active = np.diff(self._offsets), np.arange(len(tails))
        cost_to_go, nodes = np.unique(tails, axis=0, return_inverse=True)
        self.costs, self.depths = tails.copy(), []
        for depth in range(lengths.max(initial=0)):
            active, nodes = (
                array[lengths[active] > depth] for array in (active, nodes)
            )
            edges = nodes * len(SYMBOLS) + symbols[self._offsets[active] + depth]
            unique_edges, nodes = np.unique(edges, return_inverse=True)
            successors, symbol = np.divmod(unique_edges, len(SYMBOLS))
            total_costs = (
                move_costs[symbol]
                + cost_to_go[successors[:, None, None], transitions[symbol]]
            )
            best_moves = total_costs.argmin(axis=2)
            cost_to_go = total_costs.min(axis=2)
            next_states = transitions[symbol[:, None], STATES, best_moves]
            self.costs[active] = cost_to_go[nodes]
            self.depths.append(
                _DawgLevel(
                    active,
                    nodes,
                    best_moves.astype(np.uint8),
                    next_states.astype(np.uint8),
                )
            )

    def __len__(self) -> int:
        return sum(len(level.best_move) for level in self.depths)

    def follow(self, entry_state: int) -> tuple[pa.Array, np.ndarray]:
        """Return each signature's optimal edit script and exit state for ``entry_state``."""
        states = np.full(len(self.costs), entry_state)
        moves = np.zeros(self._offsets[-1], np.int64)
        for distance, level in reversed(list(enumerate(self.depths, start=1))):
            index = level.nodes, states[level.signatures]
            moves[self._offsets[level.signatures + 1] - distance] = level.best_move[
                index
            ]
            states[level.signatures] = level.next_state[index]
        move_bytes, move_offsets = text.to_utf8_bytes(pa.array(EDIT_SEQUENCES))
        move_lengths = np.diff(move_offsets)[moves]
        audit_bytes = move_bytes[concat_ranges(move_offsets[moves], move_lengths)]
        return (
            text.from_utf8_bytes(
                audit_bytes, lengths_to_offsets(move_lengths)[self._offsets]
            ),
            states,
        )


def plan_signatures(
    signatures: pa.Array, tails: pa.ListArray, costs: EditCosts
) -> Columns:
    """Compute the ``PLAN`` fields for each signature, using one shared graph."""
    graph = SuffixDawg(
        signatures, tails.flatten().to_numpy().reshape(-1, len(STATES)), costs
    )
    audits, exit_states = zip(*map(graph.follow, STATES))
    offsets = np.arange(len(signatures) + 1) * len(STATES)
    signature_order = np.arange(offsets[-1]).reshape(len(STATES), -1).T.ravel()
    return {
        "costs": as_lists(offsets, graph.costs.ravel()),
        "audits": as_lists(offsets, pa.concat_arrays(audits).take(signature_order)),
        "exits": as_lists(offsets, np.concatenate(exit_states)[signature_order]),
    }
