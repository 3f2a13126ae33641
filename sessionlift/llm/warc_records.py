"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_BLOCK_BYTES = 2**31 - 1
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*chunked", re.IGNORECASE | re.MULTILINE
)

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when the rest of an archive cannot be parsed."""


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for ``payload`` using chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            HTTP_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(response: bytes) -> bytes | None:
    """Return the response body without chunk framing, extensions or trailers, or None if the framing is malformed."""
    headers, separator, body = response.partition(2 * _LINE_END)
    if not separator:
        return None
    if not _CHUNKED_ENCODING_PATTERN.search(headers):
        return body
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != _LINE_END:
            break
        chunks.append(body[chunk_header.end() : end])
        position = end + 2
    return None


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    all_headers = {**headers, "Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block),
        compresslevel=1,
        mtime=0,
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (keyed by lowercase name) and content block of each record in a plain or gzipped archive."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    try:
        for version_line in stream:
            if not version_line.strip():
                continue
            headers, name = {}, ""
            while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
                if line[0] in " \t":
                    headers[name] += " " + line.strip()
                else:
                    name, _, value = line.partition(":")
                    headers[name := name.lower()] = value.strip(" \t")
            length = int(headers["content-length"])
            if (
                not version_line.startswith(b"WARC/")
                or not 0 <= length <= _MAX_BLOCK_BYTES
            ):
                raise ValueError("not a record")
            if len(block := stream.read(length)) < length:
                raise EOFError("the block is cut off")
            yield headers, block
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error
