"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RECORD_TERMINATOR = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Longer headers are treated as corrupt so that a stream without line breaks cannot exhaust memory.
MAX_HEADER_BYTES = 1 << 22
CHUNK_BYTES = 1 << 20


def build_page_record(page: dict, date: str) -> bytes:
    """Serialize a page as a ``response`` record, or as a ``revisit`` record if ``original_id`` is set.

    A revisit refers to the original page and contains only the HTTP header. ``Page-ID`` and
    ``Refers-To-Page-ID`` are extension fields, omitted when the id is null.
    """
    payload = page["payload"]
    is_revisit = page["original_id"] is not None
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _build_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7F]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _build_record_id(page["original_id"], page["digest"])
            if is_revisit
            else None
        ),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["original_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + RECORD_TERMINATOR


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    unfolded = (
        header.decode("utf-8", "replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


def read_header(stream: BinaryIO) -> bytes:
    """Read the next header, including the blank line that ends it.

    Skips leading blank lines and returns empty bytes at EOF.
    """
    header = bytearray()
    while len(header) <= MAX_HEADER_BYTES and (
        line := stream.readline(MAX_HEADER_BYTES)
    ):
        if line not in (b"\r\n", b"\n"):
            header += line
        elif header:
            return bytes(header + line)
    if header:
        raise ValueError("a head does not end")
    return b""


def stream_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's header fields and an iterator over its bytes in chunks.

    Callers must exhaust the chunks before advancing to the next record. Records are delimited only by
    ``Content-Length``, so a block may contain arbitrary bytes, including a nested archive.
    """
    while header := read_header(stream):
        fields = parse_header_fields(header)
        if (
            not header.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"no record starts with {header[:40]!r}")
        yield fields, _iter_record_chunks(header, stream, int(fields["content-length"]))


def _iter_record_chunks(
    header: bytes, stream: BinaryIO, remaining_bytes: int
) -> Iterator[bytes]:
    yield header
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))):
            raise EOFError("the archive ends within a record")
        remaining_bytes -= len(chunk)
        yield chunk
    yield RECORD_TERMINATOR


def _build_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
