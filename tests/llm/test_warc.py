"""Test WARC round trips, the on-disk format, and behaviour on failures and reruns."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from cohortflow.llm import queries, queries_sql, warc
from cohortflow.sources.tables import from_records
from tests.llm.support import generate_text, read_table_rows, with_conflicting_columns
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    crash_before_publish,
)

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_ARCHIVE_SETTINGS = warc.ArchiveSettings(file_bytes=12_000, min_shards=4)
CRAWL = [
    (n, f"https://example.org/{n}", generate_text(n % 3 and n, 250))
    for n in range(-20, 220)
]


def read_archive_files(folder):
    return {
        path.name: path.read_bytes() for path in sorted(Path(folder).glob("*.warc.gz"))
    }


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_archived_sample_pages_match_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.ARCHIVED_PAGES)
    assert_same_rows(queries.archived_pages(spark, data_dir), expected)


def test_independent_parser_reads_all_sample_pages(spark, data_dir, tmp_path):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_table_rows(data_dir, "pages")
    ]
    pages += [(-1 - page_id, url, html) for page_id, url, html in pages[::3]]
    warc.write_archive(from_records(spark, pages, PAGE_SCHEMA), str(tmp_path))
    records = {}
    for content in read_archive_files(tmp_path).values():
        for member in iter_gzip_members(content):
            header, _, body = member.partition(b"\r\n\r\n")
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
            records[fields["WARC-Record-ID"]] = fields, payload
    actual = Counter(
        (fields["WARC-Type"], records[fields.get("WARC-Refers-To", record_id)][1])
        for record_id, (fields, _) in records.items()
        if fields["WARC-Type"] != "warcinfo"
    )

    expected = Counter()
    for _, _, html in pages:
        payload = (html or "").encode()
        is_revisit = len(payload) >= 1000 and expected["response", payload]
        expected["revisit" if is_revisit else "response", payload] += 1
    assert actual == expected and any(
        record_type == "revisit" for record_type, _ in actual
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    tied = "t" * 2000
    # Synthetic header injection: a URL and a page body that mimic WARC record headers.
    forged_url = "http://a/é b\r\nWARC-Type: x"
    forged_page = "\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (1, "u", large),
        (3, "u", large),
        (2, "u", large),
        (2, "u", large),
        (None, "u", large),
    ]
    rows += [(4, None, small), (5, "", small), (6, "u", None), (7, "u", "")]
    rows += [(8, forged_url, forged_page), (9, "a", tied), (9, "b", tied)]
    rows += [(10, "u", "long " * 2**20)]
    warc.write_archive(
        with_conflicting_columns(from_records(spark, rows, PAGE_SCHEMA)), str(tmp_path)
    )
    records = warc.read_archive(spark, str(tmp_path)).toArrow()

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 3
        type_fields = (
            ("revisit", 3, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_fields)
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert collect_sorted_rows(records.select(columns)) == sorted(
        expected, key=lambda row: row[0] or 0
    )
    by_page = {record["page_id"]: record for record in records.to_pylist()}
    assert len(set(records["record_id"].to_pylist())) == len(rows)
    assert by_page[1]["refers_to_record"] == by_page[3]["record_id"]
    assert by_page[4]["url"] == "about:blank"
    assert by_page[8]["url"] == "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x"


def test_files_are_sorted_rolled_over_and_listed_in_manifest(spark, tmp_path):
    manifest = warc.write_archive(
        from_records(spark, CRAWL[::-1], PAGE_SCHEMA),
        str(tmp_path),
        SMALL_ARCHIVE_SETTINGS,
    )
    files, page_ids = read_archive_files(tmp_path), []
    assert len(files) > 2 * len({name[:10] for name in files}) > 2
    assert not list(tmp_path.glob("*.open"))
    for entry, (name, content) in zip(
        sorted(manifest.collect()), files.items(), strict=True
    ):
        warcinfo, *records = iter_gzip_members(content)
        assert warcinfo.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for record in records:
            header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
            digest = base64.b32encode(hashlib.sha1(block).digest())
            assert fields[b"WARC-Block-Digest"] == b"sha1:" + digest
            assert int(fields[b"Content-Length"]) == len(block)
            page_ids.append(int(fields[b"WARC-Page-ID"]))
        checksum = hashlib.sha256(content).hexdigest()
        page_id_range = page_ids[-len(records)], page_ids[-1]
        assert entry == (name, len(records), len(content), checksum, *page_id_range)
        assert len(content) <= SMALL_ARCHIVE_SETTINGS.file_bytes
    assert page_ids == list(range(-20, 220))


def test_output_is_byte_identical_across_partitioning_and_retries(spark, tmp_path):
    baseline_dir = str(tmp_path / "first")
    retry_dir = str(tmp_path / "second try")
    warc.write_archive(
        from_records(spark, CRAWL, PAGE_SCHEMA).coalesce(1),
        baseline_dir,
        SMALL_ARCHIVE_SETTINGS,
    )
    shuffled = from_records(spark, CRAWL[::-1], PAGE_SCHEMA).repartition(5)
    with crash_before_publish("_archive.json"), pytest.raises(SimulatedCrash):
        warc.write_archive(shuffled, retry_dir, SMALL_ARCHIVE_SETTINGS)
    with pytest.raises(FileNotFoundError):
        warc.read_archive(spark, retry_dir)
    warc.write_archive(shuffled, retry_dir, SMALL_ARCHIVE_SETTINGS)
    assert read_archive_files(baseline_dir) == read_archive_files(retry_dir)
    assert warc.read_archive(spark, retry_dir).count() == len(CRAWL)
    with pytest.raises(FileExistsError):
        warc.write_archive(shuffled, retry_dir, SMALL_ARCHIVE_SETTINGS)


def test_read_fails_on_corrupt_file(spark, tmp_path):
    warc.write_archive(
        from_records(spark, [(1, "u", "some page")], PAGE_SCHEMA), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload so that it no longer matches its digest.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"some", b"same"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        warc.write_archive(
            from_records(spark, [], PAGE_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
    assert warc.read_archive(spark, str(tmp_path)).collect() == []
