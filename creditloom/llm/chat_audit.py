"""Parse formatted conversations and compute checksums for reconciliation with their source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.chat import extract_loss_text, parse_turns

# Batch sizes for converting parts to Python objects and for emitting audit rows.
_PARTS_PER_BATCH = 64
_AUDITS_PER_BATCH = 4096

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_messages")
_AUDIT_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_messages bigint"""


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Compute counts and checksums per conversation from the output of `format_conversations`.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over role, newline, text and newline per turn),
    `loss_chars` and `loss_sha256` (over the result of `extract_loss_text`), `formatted_chars` and
    `n_messages`. Parts are parsed in parallel. SHA-256 digests cannot be merged, so the parts are
    then hashed incrementally in order, without loading a whole conversation into memory.

    Parts with a null `conv_id` form one conversation. Empty input returns an empty DataFrame.
    """
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, batch.num_rows, _PARTS_PER_BATCH)
            for row in batch.slice(offset, _PARTS_PER_BATCH).to_pylist()
        )
        audits = (
            _audit_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        for audit_batch in batched(audits, _AUDITS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(audit_batch), arrow_schema)

    sorted_parts = (
        _parse_parts(parts)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return sorted_parts.mapInArrow(audit_partition, schema)


def _parse_parts(parts: DataFrame) -> DataFrame:
    """Return each part's counts, with its `transcript` and `loss` text as binary columns."""
    formatted = F.col("formatted")
    parsed_columns = {
        "turns": parse_turns(formatted, F.col("open_role")),
        "loss": extract_loss_text(formatted, F.col("loss_mask")),
    }
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parts.withColumns(parsed_columns).select(
        "conv_id",
        "part",
        F.concat_ws("", lines).cast("binary").alias("transcript"),
        F.col("loss").cast("binary"),
        F.size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length(formatted).alias("formatted_chars"),
        "n_messages",
    )


def _audit_conversation(conv_id: object, parts: Iterable[dict]) -> dict:
    transcript_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    for part in parts:
        transcript_hasher.update(part["transcript"])
        loss_hasher.update(part["loss"])
        for name in _COUNT_COLUMNS:
            counts[name] += part[name]
    digests = {
        "turns_sha256": transcript_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
