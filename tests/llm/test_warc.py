from __future__ import annotations

import gzip
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionlift.llm.warc import read_warc, resolve_revisits, write_warc
from sessionlift.llm.warc_records import (
    HTTP_HEAD,
    format_record,
    extract_http_payload,
    build_http_response,
)
from sessionlift.storage.scratch import create_small_df
from tests.llm.corpora import make_long_text

SCHEMA = "page_id long, url string, html string"


def test_pages_round_trip_with_segmentation_chunking_and_revisits(spark, tmp_path):
    # Synthetic pages, including payloads that mimic WARC record and HTTP chunk framing.
    duplicate_html = "é" * 50
    framing_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\0" * 20
    rows = [
        (5, "http://a.example/", duplicate_html),
        (3, "http://b.example/x y\r\nWARC-Type: other", duplicate_html),
        (None, None, duplicate_html),
        *[(7, "http://c.example/ü", framing_html)] * 2,
        (8, "", framing_html),
        (9, "u", None),
        (10, "u", ""),
        *((page_id, "u", "x" * 99) for page_id in (11, 12)),
        (-13, "u", make_long_text(20_000)),
    ]
    pages_df = create_small_df(spark, rows, SCHEMA).withColumns(
        {"digest": F.lit(1), "original": F.lit(2)}
    )
    write_warc(
        pages_df,
        f"{tmp_path}/out",
        segment_bytes=300,
        chunk_bytes=77,
        file_bytes=60_000,
        suffix=".warc.gz",
    )
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ]
    assert (
        sum(
            archive.startswith(b"WARC/1.1\r\nWARC-Type: continuation")
            for archive in archives
        )
        > 1
    )

    records = resolve_revisits(read_warc(spark, f"{tmp_path}/out")).collect()
    original_page_ids = {5: 3, None: 3, 8: 7}
    assert Counter(
        (row.page_id, bytes(row.payload), row.original_page_id, row.problem)
        for row in records
    ) == Counter(
        (page_id, (html or "").encode(), original_page_ids.get(page_id), None)
        for page_id, _, html in rows
    )
    assert all(
        row.record_type
        == ("revisit" if row.page_id in original_page_ids else "response")
        for row in records
    )
    urls = {row.page_id: row.url for row in records}
    assert (urls[None], urls[7]) == ("about:blank", "http://c.example/ü")
    assert urls[3] == "http://b.example/x%20y%0D%0AWARC-Type:%20other"


def test_corruption_is_reported_per_record(spark, tmp_path):
    # These archives are intentionally corrupted.
    block = build_http_response(b"0123456789" * 3, 8)

    def make_segments(record_id, block=block, extra_length=0):
        first_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "Content-Type": "application/http",
        }
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
        }
        last_headers = continuation_headers | {
            "WARC-Segment-Total-Length": len(block) + extra_length
        }
        parts = zip(
            [first_headers, continuation_headers, last_headers],
            [block[:90], block[90:110], block[110:]],
        )
        return [
            format_record(headers | {"WARC-Segment-Number": n}, part)
            for n, (headers, part) in enumerate(parts, 1)
        ]

    valid_segments = make_segments("sound")
    corrupt_segments = (
        make_segments("gap")[::2]
        + make_segments("no end")[:2]
        + make_segments("no start")[1:]
        + make_segments("only start")[:1]
    )
    corrupt_segments += make_segments("length", extra_length=1) + make_segments(
        "framing", block.replace(b"8\r\n", b"9\r\n", 2)
    )
    warcinfo = format_record(
        {"WARC-Type": "warcinfo", "WARC-Record-ID": "info"}, b"software: test"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([valid_segments[2], *corrupt_segments, valid_segments[1]])
    )
    (tmp_path / "b.warc").write_bytes(
        gzip.decompress(valid_segments[1] + valid_segments[0] + warcinfo + warcinfo)[
            :-9
        ]
    )
    actual = {
        row.record_id: (row.problem, row.payload)
        for row in read_warc(spark, str(tmp_path)).collect()
    }
    assert actual == {
        "sound": (None, b"0123456789" * 3),
        "info": (None, b"software: test"),
        **dict.fromkeys(
            ["gap", "no end", "no start", "only start"], ("missing segment", None)
        ),
        "length": ("wrong total length", None),
        "framing": ("bad framing", None),
        None: ("damaged archive", None),
    }


@pytest.mark.parametrize(
    ("response", "payload"),
    [
        (
            HTTP_HEAD
            + b"A;name=value\r\n0123456789\r\n1\r\n\n\r\n0\r\nTrailer: x\r\n\r\n",
            b"0123456789\n",
        ),
        (b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc", b"3\r\nabc"),
        (HTTP_HEAD + b"3\r\nabc\r\n", None),
        (HTTP_HEAD + b"g\r\n", None),
        (b"no head", None),
    ],
)
def test_extract_http_payload_handles_chunk_framing(response, payload):
    assert extract_http_payload(response) == payload


def test_small_pages_are_packed_into_files_by_byte_size(spark, tmp_path):
    pages_df = create_small_df(
        spark, [(n, "u", f"{n:0113}") for n in range(1000)], SCHEMA
    ).coalesce(1)
    write_warc(pages_df, f"{tmp_path}/out", file_bytes=500 * (113 + len(HTTP_HEAD)))
    assert len(list(tmp_path.glob("out/part-*"))) == 2
    size_counts_df = (
        read_warc(spark, f"{tmp_path}/out", {"size": F.length("payload")})
        .groupBy("size")
        .count()
    )
    assert size_counts_df.collect() == [(113, 1000)]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(create_small_df(spark, [], SCHEMA), f"{tmp_path}/out")
    assert resolve_revisits(read_warc(spark, f"{tmp_path}/out")).collect() == []
