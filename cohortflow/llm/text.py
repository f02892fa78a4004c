"""Vectorised tokenisation and hashing for Arrow arrays of non-null texts.

A *word* is a sequence of characters other than ASCII whitespace. A *term* is a lowercased sequence
of letters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortflow.llm.batches import lengths_to_offsets, concat_ranges

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`to_utf8_bytes`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit each text."""
    joined = to_utf8_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
    )


def join_words(texts: pa.Array) -> pa.Array:
    """Join the words of each text with single spaces."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    return pc.binary_join(words, pa.scalar(" ", texts.type))


def add_affixes(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    left, right, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(left, texts, right, separator)


def normalize_terms(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace all but letters and combining marks with spaces, leaving terms."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def rolling_reduce(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by doubling; combined ranges may overlap."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` consecutive hashes."""
    return rolling_reduce(
        hashes, length, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


@dataclass(frozen=True)
class Words:
    """Word boundaries within the concatenated bytes of a batch of texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Find word boundaries. ``offsets`` delimits texts in words, ``text_offsets`` in bytes."""
        data, text_offsets = to_utf8_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, stops, np.searchsorted(starts, text_offsets)
        )

    def stretches(self, first_words: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """Extract spans of ``n_words`` words starting at ``first_words``; spans may overlap."""
        data = self.data.tobytes()
        bounds = zip(
            self.starts[first_words].tolist(),
            self.stops[first_words + n_words - 1].tolist(),
        )
        return pa.array([data[start:stop] for start, stop in bounds], pa.large_string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, reading it eight bytes at a time."""
        lengths = self.stops - self.starts
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) << 3
        remaining = (np.repeat(lengths, n_chunks) - chunk_offsets).astype(np.uint64)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        strided_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunks = strided_view[np.repeat(self.starts, n_chunks) + chunk_offsets]
        chunks <<= 64 - 8 * np.minimum(remaining, 8)
        return np.add.reduceat(
            mix64(chunks ^ (remaining * GOLDEN_GAMMA)),
            lengths_to_offsets(n_chunks)[:-1],
        )
