"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
INTERNAL_NAMES = (
    *(
        "key",
        "row",
        "block",
        "bucket",
        "words",
        "lines",
        "chunks",
        "size",
        "rank",
        "lot",
    ),
    *(
        "kept",
        "fingerprint",
        "group",
        "stratum",
        "leaf",
        "shard",
        "part",
        "payload",
        "score",
    ),
    *(
        "expected_grade",
        "n_words",
        "n_lines_removed",
        "copies",
        "head",
        "grade",
        "odd.name",
    ),
    *(
        "tree",
        "partition",
        "position",
        "root",
        "runs",
        "collapsed",
        "tokens",
        "secrets",
        "cutoffs",
    ),
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "vor", "na", "pli", "dur", "o", "ß")


def prose(seed: int, n_words: int) -> str:
    """Generate one line of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | tuple | None]) -> DataFrame:
    """Create a DataFrame from texts (assigned sequential IDs) or (`doc_id`, `text`, ...) tuples."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def read_sample_rows(data_dir: str, name: str) -> list[tuple]:
    """Read all rows of a sample table as tuples."""
    return list(
        zip(*parquet.read_table(f"{data_dir}/{name}.parquet").to_pydict().values())
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a string column for each name in `INTERNAL_NAMES` to test for name collisions."""
    return rows.select("*", *[F.lit("mine").alias(name) for name in INTERNAL_NAMES])


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, blank, long and duplicate texts and null, duplicate or extreme IDs."""
    duplicate_text = "\n".join(prose(seed, 12) for seed in range(900, 912))
    return [
        (-(2**63), "", "en", "web"),
        (1, None, None, None),
        (2, " \t\n\x0b\x0c\r", "en", ""),
        (3, duplicate_text, "en", "web"),
        (3, duplicate_text, "en", "web"),
        (3, prose(3, 40), "en", "web"),
        (4, duplicate_text, None, "books"),
        (None, duplicate_text, "de", "books"),
        (None, prose(5, 30), "de", None),
        (6, "\n".join(prose(seed, 50) for seed in range(1000, 1400)), "en", "web"),
        (7, "ab " * 4000, "en", "web"),
        (8, "Ünï cödé 日本語 😀 A\x00B C\x85D", "ja", "😀"),
        (2**63 - 2, "ab " * 3000, "en", "￿"),
    ]
