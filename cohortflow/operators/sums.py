"""High-cardinality grouped sums where map-side aggregation would not fit in task memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.joins import PROBE_FRACTION
from cohortflow.workspace import materialize

TASK_ROWS_CONF_KEY = "spark.cohortflow.taskRows"
DEFAULT_TASK_ROWS = 500_000


def bounded_sums(
    df: DataFrame, value_col: str, partition_cols: Sequence[str], *, source: DataFrame
) -> DataFrame:
    """Sum ``value_col`` grouped by all other columns, in tasks of bounded size.

    When most keys are unique, map-side aggregation only builds a hash table as large as the input
    split. Large tables are therefore hash-partitioned by ``partition_cols`` first, at about
    ``spark.cohortflow.taskRows`` rows per partition. Later aggregations on those columns reuse
    this partitioning. Only hot keys that would fill a partition on their own are pre-aggregated.

    ``source`` is the table that ``df`` is derived from and should be cheap to scan. It is counted
    and sampled for hot keys, which affects partitioning but never which rows are summed.
    """
    spark = df.sparkSession
    keys = df.drop(value_col).columns

    def sum_by_key(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(keys).agg(F.sum(value_col).alias(value_col))

    rows_per_task = int(spark.conf.get(TASK_ROWS_CONF_KEY, str(DEFAULT_TASK_ROWS)))
    num_partitions = math.ceil(source.count() / rows_per_task)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return sum_by_key(df)
    fingerprint = F.xxhash64(*partition_cols)
    counts = (
        source.sample(PROBE_FRACTION, seed=0).groupBy(fingerprint.alias("_key")).count()
    )
    hot_keys = materialize(
        counts.where(F.col("count") > PROBE_FRACTION * rows_per_task).select("_key")
    )
    if not hot_keys.isEmpty():
        hot_df, remaining_df = (
            df.join(F.broadcast(hot_keys), fingerprint == F.col("_key"), how)
            for how in ("semi", "anti")
        )
        df = remaining_df.unionByName(sum_by_key(hot_df))
    return sum_by_key(df.repartition(num_partitions, *partition_cols))
