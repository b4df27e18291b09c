"""Streaming I/O for WARC 1.1 records (ISO 28500) that never buffers a whole record."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"

# Larger header blocks are treated as corrupt instead of being read into memory.
MAX_HEADER_BYTES = 2**24

_GZIP_WBITS = 31


def write_record(
    sink: BinaryIO,
    fields: Mapping[str, str],
    length: int,
    block: Iterable[bytes],
    level: int,
) -> int:
    """Write a record with a `length`-byte `block` as one gzip member; return the bytes written."""
    lines = [
        f"{name}: {value}\r\n"
        for name, value in {**fields, "Content-Length": length}.items()
    ]
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    written = sink.write(
        compressor.compress(VERSION_LINE + "".join(lines).encode() + b"\r\n")
    )
    for data in block:
        length -= len(data)
        written += sink.write(compressor.compress(data))
    if length:
        raise ValueError(
            f"record {fields['WARC-Record-ID']} is not of its declared length"
        )
    return written + sink.write(compressor.compress(RECORD_END) + compressor.flush())


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield payload chunks of at most `chunk_bytes` from an uncompressed stream of records.

    The payload of an HTTP message is its raw body, without decoding. Truncated or malformed input
    raises ValueError.
    """
    while header := _read_header(source, MAX_HEADER_BYTES):
        if not header.startswith(b"WARC/") or not header.endswith(RECORD_END):
            raise ValueError("expected the header of a WARC record")
        fields = _parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a WARC record lacks a valid Content-Length")
        remaining = int(fields["content-length"])
        http_header = b""
        if fields.get("content-type", "").startswith("application/http"):
            http_header = _read_header(source, min(remaining, MAX_HEADER_BYTES))
            remaining -= len(http_header)
        record = {
            "record_id": _strip_angle_brackets(fields.get("warc-record-id")),
            "record_type": fields.get("warc-type"),
            "url": _strip_angle_brackets(fields.get("warc-target-uri")),
            "refers_to": _strip_angle_brackets(fields.get("warc-refers-to")),
            "declared_digest": fields.get("warc-payload-digest"),
            "http_headers": http_header.decode("latin-1") or None,
        }
        digest = hashlib.sha256()
        for chunk_no, offset in enumerate(range(0, max(remaining, 1), chunk_bytes)):
            read_size = min(chunk_bytes, remaining - offset)
            data = source.read(read_size)
            is_last = offset + read_size == remaining
            if len(data) < read_size or (
                is_last and source.read(len(RECORD_END)) != RECORD_END
            ):
                raise ValueError(f"record {record['record_id']} is cut short")
            digest.update(data)
            yield {
                **record,
                "chunk_no": chunk_no,
                "is_last": is_last,
                "bytes_so_far": offset + read_size,
                "sha256_so_far": digest.hexdigest(),
                "data": data,
            }


def _read_header(source: BinaryIO, limit: int) -> bytes:
    """Read up to and including the next blank line, consuming at most `limit` bytes."""
    header = bytearray()
    while line := source.readline(limit - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, lowercasing names and unfolding indented continuation lines."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\r\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri[1:-1] if uri and uri.startswith("<") and uri.endswith(">") else uri
