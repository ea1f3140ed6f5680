"""Serialization and parsing of individual WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import re
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:invalid"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """One capture of a page. A revisit has no ``payload`` and references the original record."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_digest: str
    payload_bytes: int
    original_id: str | None
    payload: bytes | None


def serialize(record: Record, captured_at: str) -> bytes:
    """Serialize a record with HTTP headers, escaping control characters and spaces in the URL."""
    block = (
        _HTTP_HEAD.format(record.payload_bytes).encode()
        + _BLANK_LINE
        + (record.payload or b"")
    )
    digest = base64.b32encode(bytes.fromhex(record.payload_digest)).decode()
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": _UNSAFE_URL_CHARS.sub(
            lambda match: quote(match[0]), record.url or _PLACEHOLDER_URL
        ),
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": record.original_id and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record.original_id and f"<{record.original_id}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse(data: bytes, offset: int) -> Record:
    """Parse the record at ``offset``, which must have been written by ``serialize``."""
    if not data.startswith(b"WARC/1.1\r\n", offset):
        raise ValueError(f"no WARC record begins at offset {offset}")
    header_end = data.index(_BLANK_LINE, offset)
    fields = _fields(data[offset:header_end])
    block_start = header_end + len(_BLANK_LINE)
    block = data[block_start : block_start + int(fields["Content-Length"])]
    http_header, _, payload = block.partition(_BLANK_LINE)
    page_id = fields.get("WARC-Page-ID")
    original_id = fields.get("WARC-Refers-To")
    return Record(
        record_id=fields["WARC-Record-ID"].strip("<>"),
        record_type=fields["WARC-Type"],
        page_id=page_id and int(page_id),
        url=(
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        payload_digest=base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        payload_bytes=int(_fields(http_header)["Content-Length"]),
        original_id=original_id and original_id.strip("<>"),
        payload=payload if fields["WARC-Type"] == RESPONSE else None,
    )


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
