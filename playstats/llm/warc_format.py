"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

Headers = Mapping[str, object]

_LINE_END = b"\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_HEAD_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_START_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTTP response with chunked transfer encoding, or a headers-only response if `payload` is None."""
    if payload is None:
        return _HTTP_HEAD
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            _HTTP_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body without chunk sizes, extensions or trailers, or None if the framing is malformed."""
    header_end = _HEAD_END_PATTERN.search(message)
    if not header_end:
        return None
    position, chunks = header_end.end(), []
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start()):
        return message[position:]
    while chunk_header := _CHUNK_START_PATTERN.match(message, position):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if message[end : end + 2] != _LINE_END:
            break
        chunks.append(message[chunk_header.end() : end])
        position = end + 2
    return None


def segment_record(
    headers: Headers, block: bytes, segment_bytes: int
) -> Iterator[tuple[Headers, bytes]]:
    """Yield the record as is if its block fits in one segment, otherwise a first segment and continuation records."""
    if len(block) <= segment_bytes:
        yield headers, block
        return
    yield {**headers, "WARC-Segment-Number": 1}, block[:segment_bytes]
    origin_id = headers["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}#{segment_number}').urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield continuation_headers, block[start : start + segment_bytes]


def serialize_record(headers: Headers, block: bytes) -> bytes:
    """Serialize a record as a separate gzip member to allow random access. Headers set to None are omitted."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record_header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        b"".join([record_header.encode(), block, _LINE_END * 2]), level=3, wbits=31
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (names lowercased) and block. Raises on a malformed or truncated record."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, but found {line[:40]!r}"
            )
        headers, name = {}, None
        while field := stream.readline().rstrip(_LINE_END).decode(errors="replace"):
            if name and field[0] in " \t":
                headers[name] = f"{headers[name]} {field.strip()}".strip()
            else:
                name, _, value = field.partition(":")
                headers[name := name.strip().lower()] = value.strip()
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"The record {headers.get('warc-record-id')} is cut off or has no length"
            )
        yield headers, block
