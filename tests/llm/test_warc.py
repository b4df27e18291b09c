"""Test WARC round trips and standard-compliant record framing. All pages are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from itertools import repeat
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from creditloom.llm.warc import list_records, parse_page_id, read_warc, write_warc
from creditloom.llm.warc_format import read_chunks, write_record
from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_rows, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"

THIRD_PARTY_RECORDS = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nContent-Length: 4\r\n"
    b"\r\na: b\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:x:2>\r\nWARC-Refers-To: <urn:x:0>\r\n"
    b"WARC-Target-URI: <http://a.example/>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_round_trips_edge_case_pages_and_deduplicates_payloads(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    responses = [
        (-1, None, large_html),
        (2, "", None),
        (3, "u", ""),
        (4, "u", small_html),
        (5, "u", small_html),
    ]
    responses += [
        (6, "a\r\nWARC-Type: x", warc_like_html),
        (6, "u", "same id"),
        (None, "u", "no id"),
    ]
    revisits = [
        (page_id, "http://b.example/", large_html)
        for page_id in (None, *range(10, 200))
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, revisits + responses * 2)
    )
    folder = str(tmp_path / "an odd % name")
    write_warc(pages_df, folder, chunk_bytes=16)

    def get_size_and_digest(html):
        return len((html or "").encode()), sha256((html or "").encode())

    id_columns = [parse_page_id(F.col(name)) for name in ("record_id", "refers_to")]
    records_df = list_records(read_warc(spark, folder))
    assert_rows(
        records_df.select(
            *id_columns, "record_type", "payload_bytes", "payload_digest"
        ),
        [
            (page_id, None, "response", *get_size_and_digest(html))
            for page_id, _, html in responses
        ]
        + [
            (page_id, -1, "revisit", *get_size_and_digest(html))
            for page_id, _, html in revisits
        ],
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(folder).iterdir()
    )
    assert (
        archive_bytes.count(large_html.encode()) == 1
        and b"a%0D%0AWARC-Type:%20x" in archive_bytes
    )


def test_large_page_is_indexed_and_read_in_chunks_with_running_digests(spark, out):
    payload = prose(0, 40_000).encode()
    rows = [
        (n, "http://a.example/", payload.decode() if n == 7 else str(n))
        for n in range(30)
    ]
    entry = (
        write_warc(make_df(spark, PAGE_SCHEMA, rows), out).filter("page_id = 7").first()
    )
    chunks_df = read_warc(spark, out, chunk_bytes=50_000).filter(
        F.col("record_id") == entry.record_id
    )
    assert_rows(
        chunks_df.select("chunk_no", "data", "sha256_so_far", "is_last"),
        [
            (
                chunk_no,
                payload[end - 50_000 : end],
                sha256(payload[:end]),
                end >= len(payload),
            )
            for chunk_no, end in enumerate(range(50_000, len(payload) + 50_000, 50_000))
        ],
    )
    gzip_member = (Path(out) / entry.file).read_bytes()[entry.offset :][: entry.length]
    header, block = gzip.decompress(gzip_member).split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
        b"Length: %d" % (len(block) - 4)
    )
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(
        b"\r\n\r\n%b\r\n\r\n" % payload
    )


def test_streams_large_record_with_bounded_memory():
    archive, chunk = io.BytesIO(), bytes(2**16)
    tracemalloc.start()
    write_record(
        archive, {"WARC-Record-ID": "<urn:x:1>"}, 2**26, repeat(chunk, 2**10), level=1
    )
    archive.seek(0)
    bytes_read = sum(
        len(row["data"]) for row in read_chunks(gzip.open(archive), len(chunk))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == 2**26 and peak_bytes < 2**22


def test_reads_third_party_archive(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(THIRD_PARTY_RECORDS)
    assert_rows(
        list_records(read_warc(spark, str(tmp_path))),
        [
            ("urn:x:1", "warcinfo", None, None, 4, sha256(b"a: b")),
            ("urn:x:2", "revisit", "http://a.example/", "urn:x:0", None, None),
        ],
    )


@pytest.mark.parametrize(
    "damaged",
    # Deliberately corrupted for the test.
    [
        THIRD_PARTY_RECORDS[:-1],
        THIRD_PARTY_RECORDS[:30],
        b"junk",
        THIRD_PARTY_RECORDS.replace(b": 4", b": 9"),
    ],
)
def test_rejects_corrupt_archive(damaged):
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(damaged), 3))


def test_accepts_empty_input_and_rejects_non_empty_output_directory(spark, out):
    assert write_warc(make_df(spark, PAGE_SCHEMA, []), out).count() == 0
    assert list_records(read_warc(spark, out)).count() == 0
    (Path(out) / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGE_SCHEMA, []), out)
