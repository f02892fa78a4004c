"""Distributed sorting and row numbering that avoid moving a table or group into one partition."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.joins import lookup_join
from cohortflow.workspace import materialize

# Maximum number of partitions whose offsets are collected to the driver and broadcast.
MAX_RUNS = 2_000_000


def sort_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort globally, breaking ties by input partition ID so that a hot key can span tasks."""
    return (
        df.withColumn("_from", F.spark_partition_id())
        .orderBy(*keys, "_from")
        .drop("_from")
    )


def add_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    *,
    within: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, globally or per non-null ``within`` group.

    Rows are range-partitioned and sorted, and each partition's numbers are offset by the count of
    preceding rows. ``order_by`` must define a total order, with no ties.
    """
    indexed = df.orderBy(*within, *order_by).selectExpr(
        "*", "spark_partition_id() AS _run", "monotonically_increasing_id() AS _serial"
    )
    return _apply_run_offsets(materialize(indexed), output_col, within, start)


def chunk_groups(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    *,
    within: Sequence[str],
    size: int,
) -> DataFrame:
    """Split each non-null group into ordered chunks of ``size`` rows and add a zero-based chunk ID.

    Groups are counted first so that only those needing multiple chunks are sorted.
    """
    if size < 1:
        raise ValueError("a piece needs at least one row")
    oversized = materialize(
        df.groupBy(*within).count().where(f"count > {size}").select(*within)
    )
    first_chunk_id = F.lit(0).cast("bigint")
    if oversized.isEmpty():
        return df.withColumn(output_col, first_chunk_id)
    small_df = lookup_join(df, oversized, within, "anti").withColumn(
        output_col, first_chunk_id
    )
    large_df = add_row_number(
        lookup_join(df, oversized, within, "semi"), output_col, order_by, within=within
    )
    return small_df.unionByName(
        large_df.withColumn(output_col, F.expr(f"{output_col} DIV {size}"))
    )


def add_file_order_row_number(scan: DataFrame, output_col: str) -> DataFrame:
    """Add zero-based row numbers to a file scan, ordered by file path and position in the file."""
    indexed = scan.selectExpr(
        "*",
        "struct(_metadata.file_path, _metadata.file_block_start) AS _run",
        "monotonically_increasing_id() AS _serial",
    )
    return _apply_run_offsets(materialize(indexed), output_col, (), 0)


def _apply_run_offsets(
    df: DataFrame, output_col: str, within: Sequence[str], start: int
) -> DataFrame:
    """Offset the consecutive IDs of each run (partition or file split) to number across runs."""
    keys = [*within, "_run"]
    run_stats = df.groupBy(keys).agg(
        F.expr("count(*) AS _rows"), F.expr("max(_serial) AS _last")
    )
    if within:
        # The number of groups is unbounded, but each join key covers at most one partition.
        group_window = Window.partitionBy(*within).orderBy("_run")
        offsets = run_stats.withColumn("_so_far", F.sum("_rows").over(group_window))
    else:
        arrow_stats = run_stats.limit(MAX_RUNS + 1).toArrow().sort_by("_run")
        if len(arrow_stats) > MAX_RUNS:
            raise ValueError(
                f"rows in more than {MAX_RUNS} partitions or files cannot be numbered"
            )
        cumulative = arrow_stats.append_column(
            "_so_far", pc.cumulative_sum(arrow_stats["_rows"])
        )
        offsets = F.broadcast(df.sparkSession.createDataFrame(cumulative))
    row_number_sql = f"{start} + _so_far - 1 - (_last - _serial) AS {output_col}"
    return df.join(offsets, keys).select(*df.columns[:-2], F.expr(row_number_sql))
