"""Serialization and parsing of WARC 1.1 (ISO 28500) response, revisit and warcinfo records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1"
CRLF = b"\r\n"
DOUBLE_CRLF = CRLF * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"


class Capture(NamedTuple):
    """The identifying fields of a page's record. The record id is derived from ``key``."""

    key: str
    page_id: int | None
    url: str | None


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(key: str, occurrence: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}/{occurrence}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters so the URL is valid in a header."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION, CRLF, lines.encode(), CRLF, block, DOUBLE_CRLF])


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: cohortflow\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture,
    payload: bytes,
    date: str,
    original: Capture | None = None,
    occurrence: int = 0,
) -> bytes:
    """Build a ``response`` record, or a ``revisit`` if given an ``original`` with the same payload.

    All headers are derived from the arguments. ``occurrence`` gives duplicate rows distinct record
    ids.
    """
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page.key, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": _labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(fields, http_headers + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original.key),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(fields, http_headers)


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)


def _check_digest(expected: str | None, content: bytes) -> None:
    if (
        expected
        and expected.startswith("sha1:")
        and expected != _labelled_digest(content)
    ):
        raise ValueError(f"a record does not match its digest {expected}")


def _record_to_row(fields: dict[str, str], block: bytes) -> dict[str, object]:
    http_headers, _, payload = block.partition(DOUBLE_CRLF)
    header_digest = fields.get("warc-payload-digest")
    if fields["warc-type"] == "response":
        _check_digest(header_digest, payload)
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    else:
        size = _parse_optional_int(
            _parse_header_fields(http_headers.split(CRLF)[1:]).get("content-length")
        )
        payload = None
        digest = (
            header_digest
            and base64.b32decode(header_digest.removeprefix("sha1:")).hex()
        )
    return {
        "page_id": _parse_optional_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": _parse_optional_int(fields.get("warc-refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def parse_records(stream: BinaryIO) -> Iterator[dict[str, object]]:
    """Yield responses and revisits from an uncompressed stream; raise ``ValueError`` if corrupt."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:20]!r}")
        lines = []
        while (line := stream.readline()) not in (CRLF, b""):
            lines.append(line)
        fields = _parse_header_fields(lines)
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(DOUBLE_CRLF)) != DOUBLE_CRLF:
            raise ValueError("a record is cut short")
        _check_digest(fields.get("warc-block-digest"), block)
        if fields.get("warc-type") in ("response", "revisit"):
            yield _record_to_row(fields, block)
