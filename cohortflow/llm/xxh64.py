"""Vectorized XXH64 over many short slices of one buffer, following the xxHash specification.

The hashes match Spark's ``xxhash64``, without converting each slice to a string first.
"""

import numpy as np
import xxhash

# The five primes of XXH64.
PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_4 = 0x85EBCA77C2B2AE63
PRIME_5 = 0x27D4EB2F165667C5
STRIPE_BYTES = 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _round(lanes: np.ndarray, acc: int = 0) -> np.ndarray:
    return _rotate_left(lanes * PRIME_2 + acc % 2**64, 31) * PRIME_1


def _process_first_stripe(
    words: np.ndarray, starts: np.ndarray, seed: int
) -> np.ndarray:
    initial_accs = (seed + PRIME_1 + PRIME_2, seed + PRIME_2, seed, seed - PRIME_1)
    accs = [
        _round(words[starts + 8 * lane], acc) for lane, acc in enumerate(initial_accs)
    ]
    merged = sum(map(_rotate_left, accs, (1, 7, 12, 18)))
    for acc in accs:
        merged = (merged ^ _round(acc)) * PRIME_1 + PRIME_4
    return merged


def hash_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of each ``data[start:stop]``. Slices may overlap or be empty."""
    lengths = stops - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = np.full(len(starts), (seed + PRIME_5) % 2**64, np.uint64)
    rows = np.flatnonzero(lengths >= STRIPE_BYTES)
    hashes[rows] = _process_first_stripe(words, starts[rows], seed)
    hashes += lengths.astype(np.uint64)

    tail_lengths = lengths & (STRIPE_BYTES - 1)
    tail_starts = stops - tail_lengths
    for offset in (0, 8, 16):
        rows = np.flatnonzero(tail_lengths >= offset + 8)
        mixed = hashes[rows] ^ _round(words[tail_starts[rows] + offset])
        hashes[rows] = _rotate_left(mixed, 27) * PRIME_1 + PRIME_4
    rows = np.flatnonzero(tail_lengths & 4 > 0)
    remaining_bytes = tail_lengths & 3
    mixed = (
        hashes[rows]
        ^ (words[(stops - remaining_bytes)[rows] - 4] & 0xFFFFFFFF) * PRIME_1
    )
    hashes[rows] = _rotate_left(mixed, 23) * PRIME_2 + PRIME_3
    for offset_from_end in (3, 2, 1):
        rows = np.flatnonzero(remaining_bytes >= offset_from_end)
        mixed = (
            hashes[rows]
            ^ data[stops[rows] - offset_from_end].astype(np.uint64) * PRIME_5
        )
        hashes[rows] = _rotate_left(mixed, 11) * PRIME_1
    hashes = (hashes ^ hashes >> 33) * PRIME_2
    hashes = (hashes ^ hashes >> 29) * PRIME_3
    hashes ^= hashes >> 32

    # For two or more stripes, one xxhash call per slice is cheaper than a NumPy pass per stripe.
    rows = np.flatnonzero(lengths >= 2 * STRIPE_BYTES)
    view = memoryview(padded)
    bounds = zip(starts[rows].tolist(), stops[rows].tolist())
    hashes[rows] = [
        xxhash.xxh64_intdigest(view[start:stop], seed) for start, stop in bounds
    ]
    return hashes
