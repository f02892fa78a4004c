"""Read and write web pages as sharded WARC archives.

The same pages and settings produce byte-identical files regardless of partitioning or task retries.
Records are range-partitioned into sorted shards whose bounds depend only on the data, and each
shard is split into files by compressed size. A file is renamed to its final name only when it is
complete, and the archive is committed only once its manifest is published.

Tasks write and read the files through PyArrow, so the folder must be on a file system that it
supports (local or mounted, HDFS, S3, GCS or Azure).
"""

import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow.functions.draws import uniform_draw
from cohortflow.llm import frames
from cohortflow.llm.batches import Columns, map_to_struct
from cohortflow.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    parse_records,
)
from cohortflow.operators.joins import salted_join
from cohortflow.sources import files
from cohortflow.workspace import ScratchScope

MANIFEST_SCHEMA = (
    "file_name string, n_records long, n_bytes long, sha256 string, "
    "first_page_id long, last_page_id long"
)
RECORDS_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "refers_to_record string, payload_bytes long, payload_digest string, payload binary, "
    "file_name string"
)
MAX_SHARDS = 50_000
SAMPLES_PER_SHARD = 16
ROW_BATCH_SIZE = 256
BATCH_BYTES = 1 << 23
_GZIP_WBITS = 31


@dataclass(frozen=True)
class ArchiveSettings:
    """Layout and compression settings for an archive.

    A file is rolled over before it would exceed ``file_bytes``, unless it has no pages yet. Each
    shard is written by one task and targets ``shard_bytes`` of payload, with the shard count
    clamped approximately between ``min_shards`` and ``MAX_SHARDS``. Identical payloads of at least
    ``revisit_bytes`` are deduplicated. Pages have no capture timestamp, so all records use
    ``captured_at``.
    """

    file_bytes: int = 1_000_000_000
    shard_bytes: int = 4_000_000_000
    min_shards: int = 16
    revisit_bytes: int = 1000
    compression_level: int = 4
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)

    @property
    def date(self) -> str:
        """The capture timestamp in ``WARC-Date`` format."""
        return self.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(self, record: bytes) -> bytes:
        """Compress a record into a gzip member, omitting the timestamp for deterministic output."""
        return zlib.compress(record, self.compression_level, _GZIP_WBITS)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(folder)


class _ArchiveFileWriter:
    """Writes one WARC file to a temporary path that is unique to the task attempt."""

    def __init__(
        self, folder: str, shard: int, file_index: int, settings: ArchiveSettings
    ):
        self.system, self.folder = _resolve_filesystem(folder)
        self.stem = f"part-{shard:05d}-{file_index:05d}"
        self.draft = f"{self.folder}/_{self.stem}-{uuid.uuid4().hex}.open"
        self.system.create_dir(self.folder)
        self.stream = self.system.open_output_stream(self.draft, None, BATCH_BYTES)
        self.checksum = hashlib.sha256()
        self.n_bytes = self.n_records = 0
        self.first_page_id = self.last_page_id = None
        self._write(settings.compress(build_warcinfo_record(self.stem, settings.date)))

    def _write(self, member: bytes) -> None:
        self.stream.write(member)
        self.checksum.update(member)
        self.n_bytes += len(member)

    def add(self, page_id: int | None, member: bytes) -> None:
        """Append one page's compressed record."""
        self._write(member)
        if not self.n_records:
            self.first_page_id = page_id
        self.last_page_id = page_id
        self.n_records += 1

    def commit(self) -> dict[str, object]:
        """Move the file to its final path and return its manifest entry.

        The commit is idempotent: the file name includes the checksum, so an existing file with that
        name is identical output from another attempt of this task.
        """
        self.stream.close()
        checksum = self.checksum.hexdigest()
        file_name = f"{self.stem}-{checksum[:16]}.warc.gz"
        if (
            self.system.get_file_info(f"{self.folder}/{file_name}").type
            == FileType.NotFound
        ):
            self.system.move(self.draft, f"{self.folder}/{file_name}")
        else:
            self.system.delete_file(self.draft)
        return {
            "file_name": file_name,
            "n_records": self.n_records,
            "n_bytes": self.n_bytes,
            "sha256": checksum,
            "first_page_id": self.first_page_id,
            "last_page_id": self.last_page_id,
        }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROW_BATCH_SIZE):
            yield from batch.slice(start, ROW_BATCH_SIZE).to_pylist()


def _iter_gzip_members(
    rows: Iterable[dict], settings: ArchiveSettings
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and compressed record.

    A row with a null payload sets the revisit target for the following rows with the same key.
    """
    date = settings.date
    for key, group in groupby(rows, itemgetter("key")):
        original = None
        for occurrence, row in enumerate(group):
            if row["payload"] is None:
                original = Capture(row["original"], row["page_id"], row["url"])
            else:
                page = Capture(key, row["page_id"], row["url"])
                record = build_page_record(
                    page, row["payload"], date, original, occurrence
                )
                yield page.page_id, settings.compress(record)


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    settings: ArchiveSettings,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
        manifest_entries = []
        writer = _ArchiveFileWriter(folder, shard, 0, settings)
        for page_id, member in _iter_gzip_members(rows, settings):
            if writer.n_records and writer.n_bytes + len(member) > settings.file_bytes:
                manifest_entries.append(writer.commit())
                writer = _ArchiveFileWriter(
                    folder, shard, len(manifest_entries), settings
                )
            writer.add(page_id, member)
        yield pa.RecordBatch.from_pylist([*manifest_entries, writer.commit()], schema)


def _prepare_captures(pages: DataFrame) -> DataFrame:
    """Derive each page's payload and a sort key that orders by id (nulls first), then content hash."""
    sortable_id = f"lpad(hex(page_id ^ {-(2**63)}L), 16, '0')"
    content_hash = "hex(xxhash64(url, payload))"
    return pages.selectExpr(
        "CAST(page_id AS long)",
        "CAST(url AS string)",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr(
        f"concat(coalesce({sortable_id}, ''), '-', {content_hash}) AS key", "*"
    )


def _find_revisits(metadata: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return the ``key`` of each revisit with the key, id and URL of the response it refers to."""
    candidates = metadata.where(F.col("size") >= revisit_bytes)
    responses = (
        candidates.groupBy("digest")
        .agg(
            F.max(F.struct("key", "page_id", "url")).alias("response"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    return (
        salted_join(
            candidates.select("digest", "key", "page_id"),
            responses,
            ["digest"],
            "inner",
        )
        .where("page_id IS DISTINCT FROM response.page_id")
        .selectExpr(
            "key", "response.key AS original", "response.page_id", "response.url"
        )
    )


def _compute_shard_bounds(metadata: DataFrame, settings: ArchiveSettings) -> list[str]:
    """Compute shard lower bounds from a hash-based sample of keys, weighted by payload size."""
    weight = F.col("size") + 1
    total_weight = metadata.agg(F.sum(weight)).first()[0] or 1
    n_shards = min(
        max(total_weight // settings.shard_bytes + 1, settings.min_shards), MAX_SHARDS
    )
    is_sampled = uniform_draw("shard bounds", 0, "key") < weight * (
        n_shards * SAMPLES_PER_SHARD / total_weight
    )
    keys = sorted(
        metadata.where(is_sampled).select("key").distinct().toArrow()["key"].to_pylist()
    )
    return keys[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]


def write_archive(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row in id order, and return the manifest.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id
    is written as a response and the others as revisits. Deduplication uses only digests, so
    payloads are shuffled once and are never used as a shuffle key.

    A null ``html`` becomes an empty payload, a missing ``url`` becomes ``about:blank``, and null
    ids sort first. Duplicate rows each get a record; those that tie for the largest id are all
    responses. Other columns are ignored, and empty input gives an empty manifest. Raises
    ``FileExistsError`` if the folder has a committed archive; a failed run can be retried in place.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/_archive.json"):
        raise FileExistsError(f"{folder} already holds an archive")
    captures = _prepare_captures(pages)
    with ScratchScope(spark):
        metadata_exprs = ("sha2(payload, 256) AS digest", "length(payload) AS size")
        metadata = frames.materialise(
            captures.selectExpr("key", "page_id", "url", *metadata_exprs)
        )
        bounds = _compute_shard_bounds(metadata, settings)

        def assign_shards(keys: pa.Array) -> Columns:
            return {"shard": [bisect_right(bounds, key) for key in keys.to_pylist()]}

        rows = captures.unionByName(
            _find_revisits(metadata, settings.revisit_bytes), True
        )
        schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))
        write_partition = partial(
            _write_shards, folder=folder, settings=settings, schema=schema
        )
        manifest_name = f"manifest-{uuid.uuid4().hex}"
        (
            frames.with_struct_fields(
                rows, map_to_struct(assign_shards, "shard int", F.col("key"))
            )
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions("key", F.isnotnull("payload"))
            .mapInArrow(write_partition, MANIFEST_SCHEMA)
            .write.parquet(f"{folder}/{manifest_name}")
        )
    files.write_json_atomic(
        spark, f"{folder}/_archive.json", {"manifest": manifest_name}
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    if not files.exists(spark, f"{folder}/_archive.json"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    manifest_name = files.read_json(spark, f"{folder}/_archive.json")["manifest"]
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{manifest_name}")


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(folder)
    count = 0
    with filesystem.open_input_stream(f"{path}/{entry['file_name']}", None) as stream:
        for count, record in enumerate(parse_records(gzip.GzipFile(fileobj=stream)), 1):
            yield record | {"file_name": entry["file_name"]}
    if count != entry["n_records"]:
        raise ValueError(
            f"{entry['file_name']} has {count} of its {entry['n_records']} records"
        )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses and revisits in the manifest's files as ``RECORDS_SCHEMA`` rows.

    Files are streamed, and every digest is verified; a corrupt or missing file fails the job. A
    revisit has a null ``payload``, but reports the size and SHA-1 of the original payload.
    """
    manifest, folder = read_manifest(spark, folder), files.qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(
        manifest_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entry in _iter_rows(manifest_batches):
            records, buffered_bytes = [], 0
            for record in _read_file(folder, entry):
                records.append(record)
                buffered_bytes += len(record["payload"] or b"")
                if buffered_bytes >= BATCH_BYTES or len(records) >= ROW_BATCH_SIZE:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "file_name"
    )
    return partitioned_manifest.mapInArrow(read_partition, RECORDS_SCHEMA)
