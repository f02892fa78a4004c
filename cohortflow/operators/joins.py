"""Skew-tolerant many-to-one joins."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.session import SHUFFLE_PARTITIONS
from cohortflow.workspace import materialize

BROADCAST_ROWS_CONF_KEY = "spark.cohortflow.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

MAX_HOT_KEYS = 10_000
SALTS_PER_PARTITION = 16
PROBE_FRACTION = 0.01


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    reused: bool = False,
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table with unique join keys (inner, left, semi or anti).

    The lookup is counted first, so it should be cheap to scan. It is broadcast if it has at most
    ``spark.cohortflow.broadcastRows`` rows; otherwise this falls back to :func:`salted_join`. In
    that case, ``reused=True`` materializes the result so that the shuffle runs only once.
    """
    keys = [on] if isinstance(on, str) else list(on)
    limit = int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_CONF_KEY, str(DEFAULT_BROADCAST_ROWS))
    )
    lookup_count = lookup.count()
    if lookup_count <= limit:
        return rows.join(F.broadcast(lookup), keys, how)
    # If a lookup partition fits in memory, use a hash join to avoid sorting the large side.
    method = (
        "shuffle_hash"
        if lookup_count <= limit * _get_shuffle_partitions(rows)
        else "merge"
    )
    joined = salted_join(rows, lookup, keys, how, method)
    return materialize(joined) if reused else joined


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def _hot_keys(rows: DataFrame, fingerprint: Column) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot keys with salt counts proportional to their frequency."""
    total_salts = SALTS_PER_PARTITION * _get_shuffle_partitions(rows)
    # max(count) is the rollup's grand total, whose key is null.
    salt_count_sql = f"int(ceil({total_salts} * (count / max(count) OVER ())))"
    return (
        rows.select(fingerprint.alias("_key"))
        .sample(PROBE_FRACTION, seed=0)
        .rollup("_key")
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .selectExpr("_key", f"{salt_count_sql} AS _salts")
        .where("_key IS NOT NULL AND _salts > 1")
    )


def _salt_count_sql(salt_counts: Mapping[int, int]) -> str:
    """Return SQL that looks up ``_key`` in ``salt_counts``, defaulting to 1.

    Spark scans a map literal linearly but uses a hash set for a long IN list, so the counts are
    encoded as one IN list per bit, containing the keys whose count has that bit set.
    """

    def key_in_sql(keys: Iterable[int]) -> str:
        return f"_key IN ({', '.join(f'{key}L' for key in keys)})"

    if not salt_counts:
        return "1"
    bit_terms = [
        f"if({key_in_sql(keys)}, {1 << bit}, 0)"
        for bit in range(max(salt_counts.values()).bit_length())
        if (keys := [key for key, count in salt_counts.items() if count >> bit & 1])
    ]
    return f"if({key_in_sql(salt_counts)}, {' + '.join(bit_terms)}, 1)"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    method: str = "merge",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` to distribute them across tasks.

    Hot keys are detected by sampling, which affects partitioning but never the result. Their rows
    are salted by input partition ID, which also separates identical rows and is stable across task
    retries. Their lookup rows are replicated once per salt. If ``rows`` is expensive to scan, pass
    a cheaper table with the same keys as ``probe``. The number of hot keys is bounded, so they are
    inlined in the query plan and each side goes through only one join.
    """
    fingerprint = F.xxhash64(*keys)
    hot_keys = _hot_keys(rows if probe is None else probe, fingerprint)
    salt_count_sql = _salt_count_sql(dict(hot_keys.collect()))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        hashed = df.withColumn("_key", fingerprint)
        return hashed.selectExpr("* EXCEPT (_key)", f"{salt_sql} AS _salt")

    salted_rows = add_salt(rows, f"spark_partition_id() % {salt_count_sql}")
    salted_lookup = add_salt(lookup, f"explode(sequence(0, {salt_count_sql} - 1))")
    return salted_rows.join(salted_lookup.hint(method), [*keys, "_salt"], how).drop(
        "_salt"
    )
