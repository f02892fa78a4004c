"""Exactly-once streaming sinks for stored tables.

On restart, Spark replays the unfinished micro-batch with the same batch ID and rows. The tables
track their committed batch IDs, so no batch is lost or applied twice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortflow.sources.stored import BatchLog, KeyedTable
from cohortflow.workspace import ScratchScope


def start_foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of new or changed rows.

    If ``every`` is set (e.g. ``"1 minute"``), the query polls for files at that trigger interval.
    Otherwise it processes the available files and stops. Progress is checkpointed under
    ``output_dir``, and each batch's scratch tables are deleted when the batch ends.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch_in_scope)
        .start()
    )


def append_batches(
    stream_df: DataFrame,
    output_dir: str,
    route_batch: Callable[[DataFrame], dict[str, DataFrame]],
    every: str | None,
) -> StreamingQuery:
    """Append the tables returned by ``route_batch`` to a :class:`BatchLog` at ``output_dir``.

    Small batches are compacted as the stream runs to keep the file count low for readers.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_log = BatchLog(batch_df.sparkSession, output_dir)
        batch_log.commit(batch_id, **route_batch(batch_df))
        batch_log.merge_recent()

    return start_foreach_batch(stream_df, output_dir, append_batch, every)


def upsert_changes(
    aggregated_df: DataFrame, output_dir: str, keys: Sequence[str], every: str | None
) -> StreamingQuery:
    """Upsert each micro-batch's new or changed rows into a :class:`KeyedTable`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch_df.sparkSession, output_dir, keys)
        if table.next_version() > batch_id:
            # Already committed, but Spark must evaluate the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df)

    return start_foreach_batch(aggregated_df, output_dir, upsert_batch, every)
