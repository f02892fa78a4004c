"""An Aho-Corasick automaton (1975) with vectorised transitions over a batch of inputs."""

from collections.abc import Mapping

import numpy as np
import pandas as pd

ROOT = 0
NO_PATTERN = -1
_POINT_BITS = 21


class Automaton:
    """A trie of patterns with failure and output links.

    ``longest[state]`` is the longest pattern that ends at a state. The output link
    ``shorter[pattern]`` points to the next longest pattern that ends at the same position.
    """

    def __init__(self, patterns: Mapping[str, int]):
        prefixes = {
            pattern[:end] for pattern in patterns for end in range(1, len(pattern) + 1)
        }
        states = {"": ROOT}
        self._children: dict[int, int] = {}
        self._failure = np.zeros(len(prefixes) + 1, np.int64)
        self.longest = np.full(len(prefixes) + 1, NO_PATTERN)
        self.shorter = np.full(max(patterns.values(), default=0) + 1, NO_PATTERN)
        # Build states breadth-first so that every link target is complete before it is used.
        for state, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)), 1):
            parent = states[prefix[:-1]]
            code_point = ord(prefix[-1])
            if parent != ROOT:
                self._failure[state] = self.step(self._failure.item(parent), code_point)
            states[prefix] = self._children[parent << _POINT_BITS | code_point] = state
            suffix_match = self.longest[self._failure[state]]
            self.longest[state] = patterns.get(prefix, suffix_match)
            if prefix in patterns:
                self.shorter[patterns[prefix]] = suffix_match
        self._edges = pd.Index(np.fromiter(self._children, np.int64))

    def step(self, state: int, code_point: int) -> int:
        """Return the next state after consuming one character."""
        while (edge := state << _POINT_BITS | code_point) not in self._children:
            if state == ROOT:
                return ROOT
            state = self._failure.item(state)
        return self._children[edge]

    def step_all(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next state of each input after consuming one character."""
        # Edge n leads to state n + 1, so a missing edge (index -1) maps to the root.
        next_states = self._edges.get_indexer(states << _POINT_BITS | code_points) + 1
        failed = np.flatnonzero((next_states == ROOT) & (states != ROOT))
        if len(failed):
            next_states[failed] = self.step_all(
                self._failure[states[failed]], code_points[failed]
            )
        return next_states
