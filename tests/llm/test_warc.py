"""Tests for WARC reading and writing. All pages are synthetic, and some archives are deliberately corrupted."""

import gzip
import io
import random

import pytest
from pyspark.sql.functions import col

from playstats.llm import warc, warc_format
from playstats.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def round_trip_warc(spark, output_dir, pages, **settings):
    pages_df = with_conflicting_columns(table(spark, PAGE_SCHEMA, pages))
    warc.write_archives(pages_df, str(output_dir), warc.ArchiveSettings(**settings))
    captures = materialize(
        warc.assemble_captures(
            warc.read_records(warc.list_archive_files(spark, str(output_dir)))
        )
    )
    return warc.resolve_revisits(captures, ["page_id", "payload"])


def test_round_trip_reassembles_segments_across_files(spark, tmp_path):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n"
    texts = [
        *EDGE_CASE_TEXTS,
        warc_like_text * 20,
        *(generate_prose(seed, 10 * seed) for seed in range(1, 20)),
    ]
    pages = [
        (page_id, "http://example.com/a b\r\nWARC-Type: é", text)
        for page_id, text in enumerate(texts)
    ]
    result = round_trip_warc(
        spark, tmp_path, pages, chunk_bytes=37, segment_bytes=200, file_bytes=5000
    )
    assert rows(result, "page_id", "payload") == [
        (page_id, (text or "").encode()) for page_id, text in enumerate(texts)
    ]
    assert set(rows(result, "url", "fault")) == {
        ("http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9", None)
    }

    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    ]
    headers_per_file = [
        [headers for headers, _ in warc_format.parse_records(io.BytesIO(content))]
        for content in contents
    ]
    assert {file_headers[0]["warc-type"] for file_headers in headers_per_file} == {
        "warcinfo"
    }
    assert "continuation" in {
        file_headers[1]["warc-type"] for file_headers in headers_per_file
    }


def test_duplicate_payloads_become_revisits_of_min_page_id(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    pages = [
        (9, "a", large),
        (4, None, large),
        (4, None, large),
        (None, "b", large),
        (1, "c", small),
        (2, "d", small),
    ]
    result = round_trip_warc(
        spark,
        tmp_path,
        [*pages, *((page_id, "e", large) for page_id in range(10, 300))],
    )
    revisits = [
        (page_id, "revisit", 4, large.encode())
        for page_id in (4, 9, None, *range(10, 300))
    ]
    responses = [
        (page_id, "response", page_id, text.encode())
        for page_id, text in ((4, large), (1, small), (2, small))
    ]
    resolved = rows(
        result, "page_id", "record_type", "original.page_id", "original.payload"
    )
    assert resolved == sort_rows(revisits + responses)
    assert result.select("record_id").distinct().count() == result.count()
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(large.encode())
            for file in tmp_path.glob("*.gz")
        )
        == 1
    )


def test_segments_from_external_writer_are_ordered_and_validated(spark, tmp_path):
    def make_segments(
        record_id: str,
        block: bytes = warc_format.build_http_response(b"0123456789" * 30, 7),
    ) -> list:
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": "2025",
            "WARC-Target-URI": "about:",
        }
        return list(
            warc_format.segment_record(
                headers | {"Content-Type": "application/http"}, block, 50
            )
        )

    truncated = make_segments("cut")
    truncated[2] = (truncated[2][0], truncated[2][1][:-1])
    segments = [
        *make_segments("whole"),
        *make_segments("twice") * 2,
        *make_segments("no start")[1:],
        *make_segments("no end")[:-1],
        *truncated,
    ]
    segments += [
        *make_segments("gap")[:3],
        *make_segments("gap")[4:],
        *make_segments("framing", CHUNKED_HEADERS + b"ff\r\nshort"),
    ]
    random.Random(1).shuffle(segments)
    contents = [
        b"".join(
            warc_format.serialize_record(*segment) for segment in segments[start::2]
        )
        for start in range(2)
    ]
    (tmp_path / "a.warc.gz").write_bytes(contents[0])
    (tmp_path / "b.warc").write_bytes(gzip.decompress(contents[1]))

    files = table(
        spark, "uri string", [(file.as_uri(),) for file in tmp_path.iterdir()]
    )
    result = warc.assemble_captures(warc.read_records(files)).select(
        "record_id", "fault", col("payload") == b"0123456789" * 30
    )
    assert rows(result) == [
        ("cut", "wrong_length", None),
        ("framing", "broken_framing", None),
        *(
            (record_id, "missing_segment", None)
            for record_id in ("gap", "no end", "no start")
        ),
        *((record_id, None, True) for record_id in ("twice", "whole")),
    ]


@pytest.mark.parametrize(
    "message, payload",
    [
        (
            CHUNKED_HEADERS
            + b"A;name=value\r\n0123456789\r\n1 \r\n\n\r\n000\r\nExpires: never\r\n\r\n",
            b"0123456789\n",
        ),
        (CHUNKED_HEADERS + b"0\r\n\r\n", b""),
        (
            b"HTTP/1.0 200 OK\n\n3\r\nTransfer-Encoding: chunked\r\n",
            b"3\r\nTransfer-Encoding: chunked\r\n",
        ),
        (CHUNKED_HEADERS + b"2\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_HEADERS + b"3\r\nabc\r\n", None),
        (CHUNKED_HEADERS + b"-1\r\n", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_extract_http_payload_handles_transfer_encoding(message, payload):
    assert warc_format.extract_http_payload(message) == payload


def test_parser_reads_folded_headers_and_rejects_truncated_files():
    content = (
        b"WARC/1.0\r\nwarc-TYPE:\r\n  resource\r\nContent-Length: 4\r\n\r\ndata\r\n\r\n"
    )
    [(headers, block)] = warc_format.parse_records(io.BytesIO(content))
    assert (headers["warc-type"], block) == ("resource", b"data")
    for malformed in (content[:-6], content[:20], content + b"junk"):
        with pytest.raises(ValueError, match="record"):
            list(warc_format.parse_records(io.BytesIO(malformed)))
