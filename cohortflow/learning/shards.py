"""Partition training rows once into size-bounded shards for multi-pass algorithms.

A shard's contents and row order depend only on the row keys, and shard results are summed in a
fixed order. Training is therefore deterministic across clusters and input partitionings, and a
shard lost to an executor failure is recomputed exactly.
"""

import copy
import gc
import io
import math
import operator
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.fingerprints import content_fingerprint
from cohortflow.workspace import materialize

# Target input values per shard, unless shards may grow. This is a hyperparameter for averaged
# models. A few million suits a large cluster, where tasks should run for seconds.
SHARD_VALUES_SETTING = "spark.cohortflow.shardValues"
SHARD_VALUES = 150_000
# Maximum number of values for shards that grow with the input.
MAX_SHARD_VALUES = 5_000_000
# Tree aggregation fan-in, lowered if the merged results would exceed FAN_IN_VALUES values.
FAN_IN = 64
FAN_IN_VALUES = 2**24
# Results with at most this many values in total are cheaper to collect than to shuffle.
FETCHED_VALUES = 2**18

SAMPLE_SIZE_SQL = "size(idxs) + 1"

_BLOCK_SCHEMA = "shard bigint, content binary"
# The JVM copies each block several times per pass, and small copies are cheap to garbage collect.
_BLOCK_BYTES = 256 * 1024


def shard_values(spark: SparkSession) -> int:
    """Return the configured target number of input values per shard."""
    return int(spark.conf.get(SHARD_VALUES_SETTING, str(SHARD_VALUES)))


def shard_count(spark: SparkSession, values: int, enough: int | None = None) -> int:
    """Return the number of shards for ``values`` input values.

    ``enough`` is a soft cap: once it is reached, shards grow in size before more are added. Each
    task has a fixed overhead and returns a model-sized result, regardless of its row count.
    """
    count = max(1, math.ceil(values / shard_values(spark)))
    return min(count, max(enough or count, math.ceil(values / MAX_SHARD_VALUES)))


def _block(shard: int, content: bytes) -> pa.RecordBatch:
    return pa.record_batch({"shard": [shard], "content": [content]})


def _serialise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise a partition, so that later passes skip the conversion from rows to Arrow."""
    if input_batches := list(batches):
        rows = pa.Table.from_batches(input_batches).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_table(rows)
        shard = rows["_shard"][0].as_py()
        content = sink.getvalue()
        for start in range(0, len(content), _BLOCK_BYTES):
            yield _block(shard, content[start : start + _BLOCK_BYTES].to_pybytes())


def _deserialise_shard(blocks: pa.Table) -> tuple[int, pa.Table]:
    content = b"".join(block.as_buffer() for block in blocks["content"])
    return blocks["shard"][0].as_py(), pa.ipc.open_stream(content).read_all()


def freeze_worker_gc() -> None:
    """Exempt a Python worker's loaded modules from garbage collection.

    Spark runs garbage collection after every task, and traversing the pandas and Arrow objects
    takes longer than a short pass.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _serialise_result(shard: int, result: ArrayLike) -> pa.RecordBatch:
    buffer = io.BytesIO()
    np.save(buffer, result)
    return _block(shard, buffer.getvalue())


def _deserialise_result(content: pa.Scalar) -> np.ndarray:
    return np.load(pa.BufferReader(content.as_buffer()))


def _sum_in_order(results: pa.Table) -> np.ndarray:
    arrays = (
        _deserialise_result(results["content"][int(i)])
        for i in np.argsort(results["shard"])
    )
    return reduce(operator.iadd, arrays, next(arrays).astype(np.float64))


def _sum_group(key: tuple[pa.Scalar], results: pa.Table) -> pa.Table:
    group = key[0].as_py()
    return pa.Table.from_batches([_serialise_result(group, _sum_in_order(results))])


class Shards:
    """Rows partitioned and ordered by key hash, and cached when used as a context manager.

    ``keys`` must uniquely identify a row, and ``size_sql`` computes its number of input values.
    For ``enough``, see :func:`shard_count`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        size_sql: str,
        enough: int | None = None,
    ):
        size_aggs = F.count("*"), F.expr(f"coalesce(sum({size_sql}), 0)")
        self.rows, num_values, content_hash = rows.agg(
            *size_aggs, content_fingerprint(*rows.columns)
        ).first()
        self.count = shard_count(rows.sparkSession, num_values, enough)
        self.fingerprint = f"{content_hash} in {self.count} shards"
        key_hash = F.xxhash64(*keys)
        self._order = [key_hash, *keys]
        self._deal(
            rows.withColumn("_shard", F.pmod(key_hash, F.lit(self.count)).cast("int"))
        )

    def _deal(self, sharded_rows: DataFrame) -> None:
        self._numbered = sharded_rows
        self._blocks = (
            sharded_rows.repartitionById(self.count, "_shard")
            .sortWithinPartitions(*self._order)
            .mapInArrow(_serialise_partition, _BLOCK_SCHEMA)
        )

    def split(self, num_groups: int) -> list["Shards"]:
        """Split the shards into groups, so that a pass over one launches no tasks for the rest."""
        if (num_groups := min(num_groups, self.count)) == 1:
            return [self]
        grouped = self._numbered.withColumn("_group", F.col("_shard") % num_groups)
        materialized = materialize(grouped, by=["_group"])
        renumbered = materialized.withColumn(
            "_shard", F.expr(f"int(_shard DIV {num_groups})")
        )
        subsets = [copy.copy(self) for _ in range(num_groups)]
        for group, subset in enumerate(subsets):
            subset.count = len(range(group, self.count, num_groups))
            subset._deal(renumbered.where(f"_group = {group}").drop("_group"))
        return subsets

    @classmethod
    def of_samples(cls, samples: DataFrame, *extra_columns: str) -> "Shards":
        """Shard labelled sparse samples by patient id."""
        rows = samples.select("patient_id", "label", "idxs", "vals", *extra_columns)
        return cls(rows, ["patient_id"], SAMPLE_SIZE_SQL)

    def __enter__(self) -> "Shards":
        self._blocks.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def total(
        self, task: Callable[[int, pa.Table], ArrayLike], shape: Sequence[int]
    ) -> np.ndarray:
        """Run ``task(shard, rows)`` on every shard and sum the model-sized results."""
        partials = self._partial_totals(task, shape).toArrow()
        return _sum_in_order(partials).reshape(shape) if partials else np.zeros(shape)

    def outcome(
        self,
        task: Callable[[int, pa.Table], ArrayLike],
        shape: Sequence[int],
        finalise: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Apply ``finalise`` to the :meth:`total` without collecting large per-shard results."""
        if self.count == 1 or self.count * math.prod(shape) <= FETCHED_VALUES:
            return finalise(self.total(task, shape))

        def sum_and_finalise(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_worker_gc()
            partials = list(batches)
            total = (
                _sum_in_order(pa.Table.from_batches(partials))
                if partials
                else np.zeros(shape)
            )
            yield _serialise_result(0, finalise(total.reshape(shape)))

        partials_df = self._partial_totals(task, shape).repartition(1)
        result = partials_df.mapInArrow(sum_and_finalise, self._blocks.schema).toArrow()
        return _deserialise_result(result["content"][0])

    def _partial_totals(
        self, task: Callable[[int, pa.Table], ArrayLike], shape: Sequence[int]
    ) -> DataFrame:
        """Tree-aggregate shard results until the number of partial sums is within the fan-in."""

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_worker_gc()
            if blocks := list(batches):
                shard, rows = _deserialise_shard(pa.Table.from_batches(blocks))
                yield _serialise_result(shard, task(shard, rows))

        results = self._blocks.mapInArrow(process_shard, self._blocks.schema)
        remaining = self.count
        fan_in = max(2, min(FAN_IN, FAN_IN_VALUES // max(math.prod(shape), 1)))
        while remaining > fan_in:
            groups = results.groupBy(F.expr(f"shard DIV {fan_in}"))
            results = groups.applyInArrow(_sum_group, _BLOCK_SCHEMA)
            remaining = math.ceil(remaining / fan_in)
        return results
