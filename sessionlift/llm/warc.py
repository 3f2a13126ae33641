"""Read and write WARC web archives, including reassembly of segmented records that span files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timezone
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.llm.documents import utf8_bytes
from sessionlift.llm.shards import Columns, arrow_schema, map_shards
from sessionlift.llm.steps import concat_binary, stored_steps
from sessionlift.llm.warc_records import (
    HTTP_HEAD,
    CorruptArchiveError,
    format_record,
    extract_http_payload,
    build_http_response,
    parse_records,
)
from sessionlift.storage.files import list_names, move
from sessionlift.storage.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_SEGMENT_BYTES = 8 * 2**20
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")

# Map output columns to their WARC header fields.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, content_type string, "
    "refers_to string, archive string, problem string, payload binary"
)
_SEGMENT_SCHEMA = f"{_RECORD_SCHEMA}, origin_id string, segment long, total_length long, is_segment boolean"

Record = dict[str, Any]


def _make_record_id(page_id: int | None, digest: str, segment: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}/{segment}').urn}>"


def _iter_page_records(
    page: Mapping[str, Any], date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    page_id, digest = page["page_id"], page["digest"]
    url = _UNSAFE_IN_URL.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    common_headers = {
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
    }
    first_headers = common_headers | {
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if page["original"] not in (None, page_id):
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["original"], digest),
        }
        yield format_record(
            {"WARC-Type": "revisit"} | first_headers | revisit_headers, HTTP_HEAD
        )
        return
    block = build_http_response(page["html"], chunk_bytes)
    starts = range(0, len(block), segment_bytes)
    segment_headers = {"WARC-Segment-Number": 1 if len(starts) > 1 else None}
    yield format_record(
        {"WARC-Type": "response"} | first_headers | segment_headers,
        block[:segment_bytes],
    )
    for segment, start in enumerate(starts[1:], 2):
        segment_headers = {
            "WARC-Record-ID": _make_record_id(page_id, digest, segment),
            "WARC-Segment-Origin-ID": common_headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment,
            "WARC-Segment-Total-Length": len(block) if segment == len(starts) else None,
        }
        yield format_record(
            {"WARC-Type": "continuation"} | common_headers | segment_headers,
            block[start : start + segment_bytes],
        )


def write_warc(
    pages: DataFrame,
    path: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 * 2**10,
    chunk_bytes: int = 4 * 2**10,
    file_bytes: int = 256 * 2**20,
    suffix: str | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped WARC files in a new directory.

    The payload is the UTF-8 HTML, wrapped in a chunked HTTP response. Responses larger than ``segment_bytes`` are split
    into continuation records, which may span files; each file holds about ``file_bytes`` of content blocks. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the smallest id are written as responses and
    the rest as revisit records.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and null ids sort last. Rows with
    the same id and payload produce the same record, written once per row. Other columns are ignored.

    Files keep Spark's default names, since readers detect the format from the content. Setting a ``suffix`` such as
    ``.warc.gz`` costs one rename per file.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES or chunk_bytes < 1:
        raise ValueError(
            f"Chunks need at least one byte, and segments 1 to {_MAX_SEGMENT_BYTES}"
        )
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        utf8_bytes("html"),
    )
    pages = pages.withColumn("digest", F.sha2("html", 256))

    def serialize(shard: pa.RecordBatch) -> Columns:
        members_by_page = (
            _iter_page_records(page, timestamp, segment_bytes, chunk_bytes)
            for page in shard.to_pylist()
        )
        return {
            "member": [member[:-1] for members in members_by_page for member in members]
        }

    with stored_steps(spark):
        by_digest = pages.filter(F.length("html") >= min_revisit_bytes).groupBy(
            "digest"
        )
        by_digest = by_digest.agg(
            F.min("page_id").alias("original"), F.count("*").alias("pages")
        )
        originals = materialize(by_digest.filter(F.col("pages") > 1).drop("pages"))
        members = map_shards(
            pages.join(originals, "digest", "left"), serialize, "member binary", "html"
        )
        block_bytes = F.length("html") + len(HTTP_HEAD)
        avg_record_bytes = (
            pages.agg(
                F.sum(block_bytes) / F.sum(F.ceil(block_bytes / segment_bytes))
            ).first()[0]
            or segment_bytes
        )
        # Spark's text writer commits safely on any file system but appends a separator to each row. A gzip member under
        # 16 MiB ends in a zero byte, so serialize() strips that byte and the writer restores it as the separator.
        options = {
            "lineSep": "\0",
            "compression": "none",
            "maxRecordsPerFile": int(file_bytes / avg_record_bytes) + 1,
        }
        members.select(F.col("member").cast("string")).write.options(**options).text(
            path
        )
    for name in list_names(spark, path) if suffix else ():
        if name.endswith(".txt"):
            move(spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}{suffix}")


def _parse_archive_shard(shard: pa.RecordBatch) -> Iterator[Record]:
    """The raw segments and the decoded whole records of some archives, and a report of each damaged archive."""
    for archive_path, content in zip(shard["path"].to_pylist(), shard["content"]):
        try:
            for headers, block in parse_records(content.as_py()):
                record = {
                    name: headers.get(header) for name, header in _TEXT_FIELDS.items()
                }
                record |= {
                    name: _parse_long(headers.get(header, ""))
                    for name, header in _NUMBER_FIELDS.items()
                }
                record |= {
                    "archive": archive_path,
                    "payload": block,
                    "is_segment": _NUMBER_FIELDS["segment"] in headers,
                }
                yield record if record["is_segment"] else _decode_record(record)
        except CorruptArchiveError:
            yield {
                "archive": archive_path,
                "problem": "damaged archive",
                "is_segment": False,
            }


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _decode_record(record: Record) -> Record:
    """Strip the HTTP headers and chunk framing from a record whose payload is still the raw content block."""
    if record.get("problem") or record["record_type"] == "revisit":
        return record | {"payload": None}
    if not (record["content_type"] or "").lower().startswith("application/http"):
        return record
    payload = extract_http_payload(record["payload"])
    return record | {
        "payload": payload,
        "problem": "bad framing" if payload is None else None,
    }


def _records_to_columns(records: Iterator[Record], schema: pa.Schema) -> Columns:
    return dict(
        zip(schema.names, pa.RecordBatch.from_pylist(list(records), schema).columns)
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Append continuation blocks to their first segment in order, and report validation failures in ``problem``."""
    is_continuation = F.col("origin_id").isNotNull()
    deduped = segments.filter(is_continuation).dropDuplicates(["origin_id", "segment"])
    continuations = deduped.groupBy(F.col("origin_id").alias("record_id")).agg(
        F.sort_array(F.collect_list(F.struct("segment", "payload"))).alias("parts"),
        F.max("total_length").alias("declared"),
    )
    reassembled = segments.filter(~is_continuation).join(
        continuations, "record_id", "full"
    )
    reassembled = reassembled.withColumn(
        "payload", F.concat("payload", concat_binary(F.col("parts.payload")))
    )
    is_complete = (F.col("segment") == 1) & F.col("declared").isNotNull()
    is_complete &= F.col("parts.segment") == F.sequence(
        F.lit(2).cast("long"), F.size("parts").cast("long") + 1
    )
    length_error = F.when(
        F.length("payload") != F.col("declared"), "wrong total length"
    )
    return reassembled.withColumn(
        "problem", F.when(is_complete, length_error).otherwise("missing segment")
    )


def read_warc(
    spark: SparkSession, path: str, extract: Mapping[str, Column] | None = None
) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path``, one row per record. Each file must fit in a task's memory.

    Continuation records are deduplicated, grouped by origin across files, ordered by segment number and validated
    against the total length. Only segmented records are shuffled. ``payload`` is the HTTP body without chunk framing,
    the full block for non-HTTP content, and null for revisit records.

    Nothing is dropped silently: invalid records have a null payload and ``problem`` set to ``missing segment``,
    ``wrong total length`` or ``bad framing``. A corrupt or truncated archive yields the records before the error,
    plus a ``damaged archive`` row.

    Archives are parsed once and their records are materialized. ``extract`` maps column names to expressions that
    replace ``payload``, so that only the required parts of it are stored.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    record_schema = arrow_schema(_RECORD_SCHEMA)
    segment_schema = arrow_schema(_SEGMENT_SCHEMA)

    def decode(shard: pa.RecordBatch) -> Columns:
        return _records_to_columns(
            map(_decode_record, shard.to_pylist()), record_schema
        )

    is_segment = F.col("is_segment")
    extract_exprs = extract or {"payload": F.col("payload")}
    metadata_cols = [name for name in record_schema.names if name != "payload"]
    extracted = F.struct(*(expr.alias(name) for name, expr in extract_exprs.items()))
    parsed = map_shards(
        files,
        lambda shard: _records_to_columns(_parse_archive_shard(shard), segment_schema),
        _SEGMENT_SCHEMA,
        "content",
    )
    payload_exprs = {
        "extracted": F.when(~is_segment, extracted),
        "payload": F.when(is_segment, F.col("payload")),
    }
    records = materialize(
        parsed.withColumns(payload_exprs), partition_by=["is_segment"]
    )

    joined = _reassemble_segments(records.filter(is_segment))
    joined = joined.select(
        *metadata_cols, F.coalesce("payload", F.lit(b"")).alias("payload")
    )
    reassembled = map_shards(joined, decode, _RECORD_SCHEMA, "payload").select(
        *metadata_cols, extracted.alias("extracted")
    )
    return (
        records.filter(~is_segment)
        .select(*reassembled.columns)
        .union(reassembled)
        .select(*metadata_cols, "extracted.*")
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced record, and add its page id as ``original_page_id``.

    These columns are null if the referenced record is missing. ``records`` is materialized first, so select only the
    required columns before calling.
    """
    with stored_steps(records.sparkSession) as store:
        records = store(records)
        is_revisit = F.col("record_type").eqNullSafe("revisit")
        revisits = records.filter(is_revisit)
        non_revisits = records.filter(~is_revisit)
        id_cols = F.col("record_id").alias("refers_to"), F.col("page_id").alias(
            "original_page_id"
        )
        referenced = non_revisits.select(*id_cols, *columns).join(
            revisits.select("refers_to").distinct(), "refers_to", "left_semi"
        )
        originals = materialize(referenced.dropDuplicates(["refers_to"]))
        resolved = store(revisits.drop(*columns).join(originals, "refers_to", "left"))
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
