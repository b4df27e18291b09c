"""Read and write WARC archives as a table with one row per record and chunk number.

Payloads are shuffled, written and read in chunks of bounded size, so task memory does not grow
with page size. Tasks open the archives through PyArrow, which must be configured separately with
access to the folder.
"""

from __future__ import annotations

import hashlib
import io
import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm import warc_format
from creditloom.llm.corpus import encode_utf8
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import union_by_name
from creditloom.runtime import materialize, get_shuffle_partitions
from creditloom.sources.files import Folder

CHUNK_BYTES = 2**16
RECORD_ID_PREFIX = "urn:page:"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# Input and output batch sizes for a task, and the estimated per-row overhead excluding data.
_ROWS_PER_BATCH = 64
_BATCH_BYTES = 2**22
_BYTES_PER_ROW = 1024

# Defined by the WARC, URI and HTTP standards.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_INDEX_SCHEMA = (
    "page_id bigint, record_id string, file string, offset bigint, length bigint"
)
_CHUNKS_SCHEMA = """
    record_id string, chunk_no int, is_last boolean, bytes_so_far bigint, sha256_so_far string,
    data binary, record_type string, url string, refers_to string, declared_digest string,
    http_headers string, file string"""


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a `write_warc` record id; null for records from other writers."""
    return F.regexp_extract(record_id, rf"^{RECORD_ID_PREFIX}(-?\d+):", 1).try_cast(
        "bigint"
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**28,
    chunk_bytes: int = CHUNK_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write a record per page (`page_id`, `url`, `html`) to gzipped archives in an empty `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id becomes a response record and the rest become revisit records. Each archive holds up to
    roughly `file_bytes` of payload and gets its final name only once complete. Returns the index:
    `page_id`, `record_id`, `file`, and the `offset` and `length` of the record's gzip member.

    A null html is treated as empty, a null url becomes `about:blank`, and invalid URI characters
    are percent-encoded. Duplicate rows produce one record; distinct rows sharing an id produce one
    each. Null ids sort last. Other columns are ignored. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make("")

    page_id = F.col("page_id").cast("bigint")
    payload = F.col("payload")
    content_hash = F.xxhash64(F.col("url").isNull(), "url", encode_utf8("html"))
    records = pages.select(
        F.format_string(f"{RECORD_ID_PREFIX}%d:%016x", page_id, content_hash).alias(
            "record_id"
        ),
        page_id,
        "url",
        encode_utf8("html").alias("payload"),
    )
    headers = materialize(
        records.select(
            "record_id",
            "page_id",
            "url",
            F.length(payload).cast("bigint").alias("size"),
            F.sha2(payload, 256).alias("digest"),
        ).distinct(),
        "warc-heads",
    )
    total_bytes = headers.agg(F.sum("size")).first()[0] or 0
    num_files = max(math.ceil(total_bytes / file_bytes), get_shuffle_partitions(spark))
    writer = _ArchiveWriter(target.uri, fetched_at, compression_level)
    index = (
        union_by_name(
            [
                _with_revisit_targets(headers, min_revisit_bytes),
                _chunk_payloads(records, chunk_bytes),
            ]
        )
        .repartition(num_files, "record_id")
        .sortWithinPartitions("record_id", F.asc_nulls_first("chunk_no"))
        .mapInArrow(writer.write, _INDEX_SCHEMA)
    )
    return materialize(index, "warc-index")


def _chunk_payloads(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each `payload` into rows of `record_id`, `chunk_no` and `data`, skipping empty ones."""
    last_chunk = F.ceil(F.length("payload") / chunk_bytes).cast("int") - 1
    data = F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return (
        records.where(F.length("payload") > 0)
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk)))
        .select("record_id", "chunk_no", data.alias("data"))
    )


def _with_revisit_targets(headers: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `record_id` with a `head` struct holding any revisit target's id and url."""
    candidate = F.struct(F.col("page_id").isNull(), "page_id", "record_id", "url")
    originals = (
        headers.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(candidate).alias("first"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("digest", F.struct("first.record_id", "first.url").alias("original"))
    )
    joined = lookup_join(
        headers,
        materialize(originals, "originals"),
        ["digest"],
        spread_by=["record_id"],
    )
    original = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    header = F.struct("page_id", "url", "size", "digest", original.alias("original"))
    return joined.select("record_id", header.alias("head"))


class _ArchiveWriter:
    """Streams a partition into one archive. Each record's header row must precede its chunks."""

    def __init__(self, folder_uri: str, fetched_at: datetime, compression_level: int):
        self._folder_uri = folder_uri
        self._level = compression_level
        self._date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        self._index_schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write to a hidden per-attempt file, then rename it; a retry overwrites the final file."""
        rows = (
            row
            for batch in batches
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        task = TaskContext.get()
        filesystem, folder = fs.FileSystem.from_uri(self._folder_uri)
        name = f"pages-{task.partitionId():06d}.warc.gz"
        temp_path = f"{folder}/.{name}.{task.taskAttemptId()}"
        with filesystem.open_output_stream(
            temp_path, None, buffer_size=_BATCH_BYTES
        ) as sink:
            entries = self._write_all(sink, name, chain([first_row], rows))
            yield from _to_record_batches(entries, self._index_schema)
        filesystem.move(temp_path, f"{folder}/{name}")

    def _write_all(
        self, sink: pa.NativeFile, name: str, rows: Iterable[dict]
    ) -> Iterator[dict]:
        offset = 0
        for record_id, record_rows in groupby(rows, itemgetter("record_id")):
            header = next(record_rows)["head"]
            http_header = _HTTP_HEADER_TEMPLATE % header["size"]
            if header["original"]:
                size, block = len(http_header), [http_header]
            else:
                size = len(http_header) + header["size"]
                block = chain(
                    [http_header],
                    _deduplicate_and_verify_chunks(record_rows, header["digest"]),
                )
            fields = self._fields(record_id, header)
            length = warc_format.write_record(sink, fields, size, block, self._level)
            entry = (header["page_id"], record_id, name, offset, length)
            yield dict(zip(self._index_schema.names, entry))
            offset += length

    def _fields(self, record_id: str, header: dict) -> dict[str, str]:
        fields = {
            "WARC-Type": "revisit" if header["original"] else "response",
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": self._date,
            "WARC-Target-URI": _encode_uri(header["url"]),
            "WARC-Payload-Digest": f"sha256:{header['digest']}",
            "Content-Type": "application/http;msgtype=response",
        }
        if original := header["original"]:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = f"<{original['record_id']}>"
            fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
            fields["WARC-Refers-To-Date"] = self._date
        return fields


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_SAFE_CHARS)


def _deduplicate_and_verify_chunks(
    chunks: Iterable[dict], expected_digest: str
) -> Iterator[bytes]:
    """Yield chunk data deduplicated by `chunk_no`, then verify it against `expected_digest`."""
    digest = hashlib.sha256()
    for _, duplicates in groupby(chunks, itemgetter("chunk_no")):
        data = next(duplicates)["data"]
        digest.update(data)
        yield data
    if digest.hexdigest() != expected_digest:
        raise ValueError("a page changed while it was being archived")


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += _BYTES_PER_ROW + len(row.get("data", b""))
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def read_warc(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` payloads, keyed by `record_id` and `chunk_no`.

    Each row holds at most `chunk_bytes` of `data`. `bytes_so_far` and `sha256_so_far` are
    cumulative, so the `is_last` row describes the whole payload. Each row also includes its
    record's `record_type`, `url`, `refers_to`, `declared_digest`, `http_headers` and `file`.
    An empty payload yields one empty chunk. A corrupt archive fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CHUNKS_SCHEMA))

    def read_file(uri: str) -> Iterator[dict]:
        filesystem, path = fs.FileSystem.from_uri(uri)
        with io.BufferedReader(
            filesystem.open_input_stream(path), _BATCH_BYTES
        ) as source:
            for chunk in warc_format.read_chunks(source, chunk_bytes):
                yield chunk | {"file": uri}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["file_path"].to_pylist())
        return _to_record_batches(chain.from_iterable(map(read_file, uris)), schema)

    # Select only the paths, so Spark lists and distributes the files without loading them.
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("_metadata.file_path").mapInArrow(
        read_partition, _CHUNKS_SCHEMA
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return each record's `record_id`, `record_type`, `url`, `refers_to` and payload metadata.

    `payload_bytes` and `payload_digest` (SHA-256) are computed from the bytes read. A revisit takes
    these values from the record it refers to, or null if that record is not in `chunks`.
    """
    payload = F.struct(
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha256_so_far").alias("payload_digest"),
    )
    columns = ["record_id", "record_type", "url", "refers_to"]
    last_chunks = chunks.where("is_last").select(*columns, payload.alias("payload"))
    records = materialize(last_chunks, "warc-records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    payloads = originals.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min("payload").alias("payload")
    )
    revisits = records.where(is_revisit).drop("payload")
    resolved = lookup_join(revisits, payloads, ["refers_to"], spread_by=["record_id"])
    return originals.unionByName(resolved).select(*columns, "payload.*")
