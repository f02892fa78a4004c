"""Parquet tables updated in numbered batches with exactly-once semantics.

Each batch is written to its own folder and becomes visible only once its commit marker exists.
An interrupted write therefore leaves the previous state readable, and replayed batches are ignored.

Compaction does not consume a batch ID, so a stream that assigns its own IDs can continue after it.
Only one writer at a time is supported.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.operators.joins import lookup_join
from cohortflow.sources import files
from cohortflow.sources.tables import write_folder
from cohortflow.workspace import ScratchScope, materialize, run_concurrently

SNAPSHOT_EVERY = 16
MAX_SEGMENTS = 16
# Compaction writes at most one file per this many input bytes, unless the output is bucketed.
MERGED_FILE_BYTES = 16 * 2**20
BUCKET_ROWS_SETTING = "spark.cohortflow.bucketRows"
DEFAULT_BUCKET_ROWS = 250_000
MAX_BUCKET_BITS = 16


class _Segment(NamedTuple):
    """An inclusive batch range stored in one folder: a single batch or several compacted ones."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return (
            str(self.first) if self.first == self.last else f"{self.first}-{self.last}"
        )


def _bucket(key: str, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << bits))


class BatchLog:
    """Append-only tables under one folder, committed together in batches numbered from 0.

    Tables containing the ``bucket_by`` column are hash-partitioned into buckets of about
    ``spark.cohortflow.bucketRows`` rows so that :meth:`lookup` can prune files. Their input is
    counted before it is written, so it should be cheap to scan.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_by: str | None = None):
        self.spark = spark
        self.path = path
        self.bucket_by = bucket_by

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        return files.count_entries(self.spark, f"{self.path}/_commits")

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return files.exists(self.spark, self._marker(_Segment(batch_id, batch_id)))

    def commit(self, batch_id: int, **tables: DataFrame) -> None:
        """Append rows to each named table, unless the batch is already committed."""
        if not self.has(batch_id):
            batch_col = F.lit(batch_id).cast("bigint")
            batch_tables = {
                name: df.withColumn("batch", batch_col) for name, df in tables.items()
            }
            self._write(_Segment(batch_id, batch_id), batch_tables)

    def read(self, table: str, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read committed rows with their ``batch``, optionally for consecutive ``batch_ids``."""
        segments = self._covering(batch_ids)
        folders = [self._folder(table, segment) for segment in segments]
        return self._scan(self._layouts(segments[-1])[table], folders, batch_ids)

    def read_latest(self, table: str) -> DataFrame:
        """Read the rows that the latest batch appended to a table."""
        return self.read(table, range(self.next_batch())[-1:]).drop("batch")

    def lookup(
        self, table: str, keys: DataFrame, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the rows matching a DataFrame of distinct ``keys``, using bucket pruning."""
        layouts = {
            segment: self._layouts(segment)[table]
            for segment in self._covering(batch_ids)
        }
        *_, latest = layouts.values()
        key, folders = latest["bucket_by"], []
        if key not in keys.columns:
            raise ValueError(
                f"{self.path}/{table} is not bucketed by any of {keys.columns}"
            )
        # Cast because hashing is type-sensitive. At most 65,536 bucket IDs are collected.
        keys_df = keys.select(
            F.col(key).cast(StructType.fromJson(latest["schema"])[key].dataType)
        )
        bits = max(layout["bits"] for layout in layouts.values())
        bucket_ids = (
            keys_df.select(_bucket(key, bits)).distinct().collect() if bits else []
        )
        for segment, layout in layouts.items():
            folder = self._folder(table, segment)
            targets = {
                f"bucket={bucket % (1 << layout['bits'])}" for (bucket,) in bucket_ids
            }
            bucket_paths = [
                f"{folder}/{name}" for name in layout["buckets"] if name in targets
            ]
            folders += bucket_paths if layout["bits"] else [folder]
        return lookup_join(
            self._scan(latest, folders, batch_ids), keys, keys.columns, "semi"
        )

    def compact(self) -> list[str]:
        """Compact all batches into one segment, with a file count based on the data size.

        If interrupted, readers keep using the old files. Superseded folders created by this run
        are deleted. The rest are no longer referenced, and their paths are returned.
        """
        self._merge(self._segments())
        return self._free_replaced()

    def merge_recent(self) -> None:
        """Compact the most recent batches if there are more than ``MAX_SEGMENTS`` segments.

        An older segment is included only if it is at most twice the combined size of all later
        ones, so each row is rewritten a logarithmic number of times. Cleanup of superseded folders
        is deferred until the next compaction to give running queries time to finish.
        """
        segments = self._segments()
        if len(segments) <= MAX_SEGMENTS:
            return
        self._free_replaced()
        tables = self._layouts(segments[-1])
        sizes = [
            sum(
                files.get_folder_size(self.spark, self._folder(table, segment))
                for table in tables
            )
            for segment in segments
        ]
        start = MAX_SEGMENTS - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._merge(segments[start:])

    def _merge(self, segments: Sequence[_Segment]) -> None:
        if len(segments) < 2:
            return
        merged = _Segment(segments[0].first, segments[-1].last)
        if not files.exists(self.spark, self._marker(merged)):
            layouts = self._layouts(segments[-1])
            key = next(
                filter(None, (layout["bucket_by"] for layout in layouts.values())), None
            )
            tables = {name: self._packed(name, segments) for name in layouts}
            BatchLog(self.spark, self.path, key)._write(merged, tables)
        earlier = [
            segment for segment in self._segments() if segment.last < merged.first
        ]
        version = files.count_entries(self.spark, f"{self.path}/_segments")
        files.write_json_atomic(
            self.spark, f"{self.path}/_segments/{version}", [*earlier, merged]
        )

    def _packed(self, table: str, segments: Sequence[_Segment]) -> DataFrame:
        """Read consecutive segments and coalesce them based on their size, without a shuffle."""
        size = sum(
            files.get_folder_size(self.spark, self._folder(table, segment))
            for segment in segments
        )
        df = self.read(table, range(segments[0].first, segments[-1].last + 1))
        return df.coalesce(max(1, math.ceil(size / MERGED_FILE_BYTES)))

    def _free_replaced(self) -> list[str]:
        """Delete superseded folders created by this run and return the paths of the rest."""
        active = self._segments()

        def is_superseded(name: str) -> bool:
            bounds = [int(bound) for bound in name.removeprefix("batch=").split("-")]
            seg = _Segment(bounds[0], bounds[-1])
            return any(
                s != seg and s.first <= seg.first <= seg.last <= s.last for s in active
            )

        superseded = [
            f"{self.path}/{table}/{name}"
            for table in (self._layouts(active[-1]) if active else ())
            for name in files.list_names(self.spark, f"{self.path}/{table}")
            if name.startswith("batch=") and is_superseded(name)
        ]
        return [
            path
            for path in superseded
            if not files.remove_owned_folder(self.spark, path)
        ]

    def _write(self, segment: _Segment, tables: dict[str, DataFrame]) -> None:
        write_tasks = [
            partial(self._write_table, df, self._folder(name, segment))
            for name, df in tables.items()
        ]
        layouts = dict(zip(tables, run_concurrently(self.spark, write_tasks)))
        files.write_json_atomic(self.spark, self._marker(segment), layouts)

    def _write_table(self, rows: DataFrame, folder: str) -> dict:
        """Write one table of a segment and return its schema and bucketing metadata."""
        files.create_owned_folder(self.spark, folder)
        key = self.bucket_by if self.bucket_by in rows.columns else None
        bits = 0
        if key:
            bucket_rows = int(
                self.spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
            )
            bits = min(
                math.ceil(math.log2(max(rows.count() / bucket_rows, 1))),
                MAX_BUCKET_BITS,
            )
        if bits:
            # Rebalance to handle skew: a hot key's bucket is split across several tasks and files.
            bucketed_df = rows.withColumn("bucket", _bucket(key, bits)).hint(
                "rebalance", "bucket"
            )
            write_folder(
                bucketed_df.sortWithinPartitions("bucket", key), folder, by=["bucket"]
            )
        else:
            write_folder(rows, folder)
        buckets = files.list_names(self.spark, folder) if bits else []
        schema = rows.schema.jsonValue()
        return {"schema": schema, "bucket_by": key, "bits": bits, "buckets": buckets}

    def _segments(self) -> list[_Segment]:
        """List the active segments: those in the latest compaction manifest, then newer batches."""
        num_versions = files.count_entries(self.spark, f"{self.path}/_segments")
        merged = []
        if num_versions:
            manifest = files.read_json(
                self.spark, f"{self.path}/_segments/{num_versions - 1}"
            )
            merged = [_Segment(*bounds) for bounds in manifest]
        new_batch_ids = range(merged[-1].last + 1 if merged else 0, self.next_batch())
        return [*merged, *(_Segment(batch_id, batch_id) for batch_id in new_batch_ids)]

    def _covering(self, batch_ids: Sequence[int] | None) -> list[_Segment]:
        segments = [
            segment
            for segment in self._segments()
            if batch_ids is None
            or (
                batch_ids
                and segment.last >= batch_ids[0]
                and segment.first <= batch_ids[-1]
            )
        ]
        if not segments:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return segments

    def _scan(
        self, layout: dict, folders: list[str], batch_ids: Sequence[int] | None
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(layout["schema"]))
        df = reader.option("recursiveFileLookup", True).parquet(*folders)
        return (
            df.where(F.col("batch").between(batch_ids[0], batch_ids[-1]))
            if batch_ids
            else df
        )

    def _layouts(self, segment: _Segment) -> dict[str, dict]:
        return files.read_json(self.spark, self._marker(segment))

    def _folder(self, table: str, segment: _Segment) -> str:
        return f"{self.path}/{table}/batch={segment.name}"

    def _marker(self, segment: _Segment) -> str:
        marker_dir = "_commits" if segment.first == segment.last else "_merges"
        return f"{self.path}/{marker_dir}/{segment.name}"


class KeyedTable:
    """A merge-on-read table with one row per key, where each version stores only changed rows.

    Reads return the latest row for each key. Every sixteenth version is a full snapshot, which
    bounds the number of versions a read has to merge. ``bucket_by`` may be one of the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_by: str | None = None,
    ):
        self._log = BatchLog(spark, path, bucket_by)
        self._keys = list(keys)

    def next_version(self) -> int:
        """Return the next version number, which equals the number of committed versions."""
        return self._log.next_batch()

    def upsert(self, rows: DataFrame, *, delete_where: str = "false") -> None:
        """Upsert ``rows`` as a new version, treating those matching ``delete_where`` as deletes."""
        version = self.next_version()
        changes = rows.selectExpr("*", f"{delete_where} AS _deleted")
        if version > 0 and version % SNAPSHOT_EVERY == 0:
            history = self._log.read("rows", self._since_snapshot(version - 1))
            changes = self._latest(
                history.unionByName(changes.withColumn("batch", F.lit(version)))
            )
        with ScratchScope(rows.sparkSession):
            self._log.commit(
                version, rows=materialize(changes) if self._log.bucket_by else changes
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, or the latest version by default."""
        versions = self._since_snapshot(version)
        return self._current(self._log.read("rows", versions), versions)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Read the current rows matching the given full or partial keys, using bucket pruning."""
        versions = self._since_snapshot(None)
        return self._current(self._log.lookup("rows", keys, versions), versions)

    def _since_snapshot(self, version: int | None) -> range:
        version = self.next_version() - 1 if version is None else version
        if not self._log.has(version):
            raise FileNotFoundError(
                f"{self._log.path} holds no such version of a table"
            )
        return range(version - version % SNAPSHOT_EVERY, version + 1)

    def _current(self, history: DataFrame, versions: range) -> DataFrame:
        current = (
            self._latest(history)
            if len(versions) > 1
            else history.where("NOT _deleted")
        )
        return current.drop("batch", "_deleted")

    def _latest(self, history: DataFrame) -> DataFrame:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY batch DESC)"
        return (
            history.selectExpr("*", f"{rank_sql} AS _age")
            .where("_age = 1 AND NOT _deleted")
            .drop("_age", "batch")
        )
