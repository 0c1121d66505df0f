"""Write web pages to WARC archives and read them back.

Payloads are deduplicated: a shared payload is stored once, and the other pages get revisit records.
Large records are split into segments, which may span multiple files. The reader groups segments by
origin id, sorts them, validates that none is missing and that their length matches the declared total,
and decodes the chunked transfer encoding.
"""

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    md5,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playstats.llm import file_sets, warc_format
from playstats.llm.batches import SLICE_BYTES, sanitize_text
from playstats.llm.groups import salted_left_join, with_group_minimum

_MANIFEST_SCHEMA = "name string, records long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WARCINFO_BLOCK = b"software: playstats\r\nformat: WARC File Format 1.1\r\n"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_GZIP_MAGIC = b"\x1f\x8b"
_ROW_OVERHEAD_BYTES = 1024

# Maps record metadata columns to their source WARC headers.
_METADATA_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "original_id": "warc-refers-to",
    "page_id": "page-id",
}
_SEGMENT_HEADERS = {
    "origin_id": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_METADATA_HEADERS | _SEGMENT_HEADERS, pa.string())
    | {"block": pa.binary()}
)
_CAPTURE_SCHEMA = pa.schema(
    dict.fromkeys(_METADATA_HEADERS, pa.string())
    | {
        "page_id": pa.int64(),
        "segments": pa.int32(),
        "fault": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing pages to WARC archives."""

    captured_at: datetime = field(default_factory=partial(datetime.now, UTC))
    # Smaller payloads are not deduplicated because a revisit record would save no space.
    min_revisit_bytes: int = 100
    chunk_bytes: int = 2**13
    segment_bytes: int = 2**14
    file_bytes: int = 2**28


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of a few megabytes, assuming the last column dominates the row size."""
    buffer = []
    buffer_bytes = 0
    data_col = schema.names[-1]
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row[data_col] or b"") + _ROW_OVERHEAD_BYTES
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _record_id(key: bytes) -> str:
    return f"<{uuid.UUID(bytes=key, version=3).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


def _build_page_records(
    page: dict, date: str, settings: ArchiveSettings
) -> Iterator[tuple[warc_format.Headers, bytes]]:
    is_revisit = page["payload"] is None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original_key"]),
            "WARC-Refers-To-Target-URI": _target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
        return iter(
            [(headers, warc_format.build_http_response(None, settings.chunk_bytes))]
        )
    block = warc_format.build_http_response(page["payload"], settings.chunk_bytes)
    return warc_format.segment_record(headers, block, settings.segment_bytes)


def _write_partition(
    settings: ArchiveSettings, folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    date = f"{settings.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = chain.from_iterable(
        _build_page_records(page, date, settings) for page in _batches_to_rows(batches)
    )
    for file_index, first_record in zip(count(), records):
        file_name = file_sets.new_file_name(file_index, ".warc.gz")
        warcinfo_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        with file_sets.create_file(folder_uri, file_name) as file:
            file_size, record_count = (
                file.write(
                    warc_format.serialize_record(warcinfo_headers, _WARCINFO_BLOCK)
                ),
                0,
            )
            for headers, block in chain([first_record], records):
                file_size, record_count = (
                    file_size
                    + file.write(warc_format.serialize_record(headers, block)),
                    record_count + 1,
                )
                if file_size >= settings.file_bytes:
                    break
        yield pa.RecordBatch.from_pylist([{"name": file_name, "records": record_count}])


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings | None = None
) -> None:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) to `.warc.gz` files in a new `folder`.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among pages that share a payload, the
    first by id (nulls last), then URL, gets the response record. The rest get revisit records, even if they
    are exact duplicates of that row. Invalid URI characters are percent-encoded, and a missing URL becomes
    `about:blank`. Large pages are segmented, never truncated. Other columns are ignored, and empty input
    produces a folder with no archives.
    """
    settings = settings or ArchiveSettings()
    payload = sanitize_text("html").cast("binary")
    page = struct(
        isnull("page_id").alias("unnamed"), "page_id", sanitize_text("url").alias("url")
    )
    pages = pages.select(
        page.alias("page"),
        unhex(sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
    )
    pages = with_group_minimum(pages, "digest", "page", "original")
    # Duplicate rows share a salt, so the window can reuse the join's partitioning to number them.
    pages = pages.withColumn(
        "copy",
        row_number().over(Window.partitionBy("digest", "salt", "page").orderBy("page")),
    )

    def build_record_key(page_col: str, copy_number: Column) -> Column:
        key_fields = struct(
            col(page_col).alias("page"), "digest", copy_number.alias("copy")
        )
        return unhex(
            md5(concat(lit(settings.captured_at.isoformat()), to_json(key_fields)))
        )

    is_first = (col("page") == col("original")) & (col("copy") == 1)
    is_response = is_first | (length("payload") < settings.min_revisit_bytes)
    records = pages.select(
        *("page.page_id", "page.url", "digest"),
        build_record_key("page", col("copy")).alias("key"),
        when(~is_response, build_record_key("original", lit(1))).alias("original_key"),
        when(~is_response, col("original.url")).alias("original_url"),
        when(is_response, col("payload")).alias("payload"),
    )
    file_sets.write_files(
        records, folder, partial(_write_partition, settings), _MANIFEST_SCHEMA
    )


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `uri` of each file that `write_archives` committed to `folder`."""
    return file_sets.read_manifest(spark, folder, _MANIFEST_SCHEMA)


def _read_file_records(uri: str) -> Iterator[dict]:
    with file_sets.open_file(uri) as file:
        stream, column_headers = (
            io.BufferedReader(file, SLICE_BYTES),
            _METADATA_HEADERS | _SEGMENT_HEADERS,
        )
        if stream.peek().startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
        for headers, block in warc_format.parse_records(stream):
            yield {
                name: headers.get(header) for name, header in column_headers.items()
            } | {"block": block}


def read_records(files: DataFrame) -> DataFrame:
    """Read all raw records from the plain or gzipped WARC files in the `uri` column, whichever tool wrote them."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            chain.from_iterable(
                _read_file_records(file["uri"]) for file in _batches_to_rows(batches)
            ),
            _RECORD_SCHEMA,
        )

    records = file_sets.repartition_by_file(files.select("uri")).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    numeric_columns = {
        name: col(name).try_cast("long")
        for name in ("page_id", "segment_number", "total_length")
    }
    return records.withColumns(
        numeric_columns | {"origin_id": coalesce("origin_id", "record_id")}
    )


def _build_capture(
    record: dict, block: bytes, num_segments: int, fault: str | None = None
) -> dict:
    payload = None
    if not fault and record["record_type"] != "revisit":
        is_http = (record["content_type"] or "").lower().startswith("application/http")
        payload = warc_format.extract_http_payload(block) if is_http else block
        fault = "broken_framing" if payload is None else None
    return record | {"segments": num_segments, "fault": fault, "payload": payload}


def _reassemble_segments(segments: Iterator[dict]) -> dict:
    """Build a capture from one record's segments, sorted by segment number. Keeps the first of any duplicates."""
    parts = [
        next(duplicates)
        for _, duplicates in groupby(segments, itemgetter("segment_number"))
    ]
    block = b"".join(part["block"] for part in parts)
    total_length = parts[-1]["total_length"]
    if total_length is None or [part["segment_number"] for part in parts] != list(
        range(1, len(parts) + 1)
    ):
        fault = "missing_segment"
    else:
        fault = None if len(block) == total_length else "wrong_length"
    return _build_capture(
        parts[0] | {"record_id": parts[0]["origin_id"]}, block, len(parts), fault
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per logical record, with its `segments` count and its `payload` stripped of HTTP framing.

    Only segmented records are shuffled, and duplicate segments are dropped. A record that cannot be
    reassembled has a null payload and a `fault`: `missing_segment`, `wrong_length` or `broken_framing`.
    Revisit records also have a null payload; see `resolve_revisits`.
    """

    def assemble_unsegmented(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            (
                _build_capture(record, record["block"], 1)
                for record in _batches_to_rows(batches)
            ),
            _CAPTURE_SCHEMA,
        )

    def assemble_segmented(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            (
                _reassemble_segments(segments)
                for _, segments in groupby(
                    _batches_to_rows(batches), itemgetter("origin_id")
                )
            ),
            _CAPTURE_SCHEMA,
        )

    is_segment = col("segment_number").isNotNull()
    schema = from_arrow_schema(_CAPTURE_SCHEMA)
    sorted_segments = (
        records.where(is_segment)
        .repartition("origin_id")
        .sortWithinPartitions("origin_id", "segment_number")
    )
    return (
        records.where(~is_segment)
        .mapInArrow(assemble_unsegmented, schema)
        .union(sorted_segments.mapInArrow(assemble_segmented, schema))
    )


def resolve_revisits(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return responses and revisits with an `original` struct of `columns` from the response storing their payload.

    `original` is null for a revisit whose response is missing. `captures` is scanned several times, so
    consider pruning unused columns and materializing it first.
    """
    responses = captures.where("record_type = 'response'").withColumn(
        "original", struct(*columns)
    )
    originals = responses.select(
        col("record_id").alias("original_id"), "original"
    ).dropDuplicates(["original_id"])
    revisits = captures.where("record_type = 'revisit'").drop("original")
    return responses.unionByName(
        salted_left_join(revisits, originals, "original_id", col("record_id"))
    )
