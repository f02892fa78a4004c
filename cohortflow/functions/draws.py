"""Deterministic, hash-based random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the salt, seed and keys.

    Unlike ``rand``, the result is stable across repartitioning and task retries. Draws with
    different salts are independent even when they share a seed.
    """
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)
