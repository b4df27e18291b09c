"""Corpus table access, plus column expressions and transformations shared across operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.columns import ColumnOrName, as_column

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

COPIES_PER_BATCH = 2**16


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def words(text: ColumnOrName) -> Column:
    """Split the text into words, returning an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression inside a higher-order function's lambda for every array
    element, which makes processing a long text quadratic.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_safe_key(value: ColumnOrName) -> Column:
    """Build a join key for which nulls compare equal."""
    return F.to_json(F.array(value))


def document_key() -> Column:
    """Build a key from `doc_id` and the text hash, to handle duplicate or null ids.

    Keys sort by `doc_id`, nulls last. Duplicate rows share a key.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    # Match the nullable fields of a stored key; a type mismatch would add a shuffle to joins.
    return key.cast("struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in `row` to avoid name collisions."""
    return documents.select(document_key().alias("key"), F.struct("*").alias("row"))


def deduplicate_by_keys(keyed_rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Deduplicate the output of `to_keyed_rows` by `keys`.

    Keeps the row whose columns other than `text` sort first when serialized as JSON.
    """
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return keyed_rows.groupBy(*keys).agg(F.min_by("row", tiebreaker).alias("row"))


def replicate_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times, replacing that column with a zero-based copy index.

    Copies are generated in batches of `COPIES_PER_BATCH`, so a single row can have a very large
    count.
    """
    count = batch_range = F.col(count_column)
    batch_ranges = F.transform(
        F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_BATCH)),
        lambda start: F.array(start, F.least(start + COPIES_PER_BATCH, count) - 1),
    )
    return (
        rows.filter(count > 0)
        .withColumn(count_column, F.explode(batch_ranges))
        .withColumn(count_column, F.explode(F.sequence(batch_range[0], batch_range[1])))
    )


def sample_ids(
    rows: DataFrame, id_column: str, sample_size: int, *aggregates: Column
) -> DataFrame:
    """Select the `sample_size` ids with the lowest hashes and compute `aggregates` for each.

    A top-k sends every partition's top rows to a single task, which with many partitions can be the
    whole table. To avoid this, a hash threshold first keeps only a few times `sample_size` ids.
    """
    n_ids = rows.agg(F.approx_count_distinct(id_column)).first()[0]
    fraction = (2 * sample_size + 100) / max(n_ids, 1)
    id_hash = F.xxhash64(id_column)
    candidates = rows.filter(id_hash / 2.0**64 + 0.5 <= fraction)
    return (
        candidates.groupBy(id_column)
        .agg(*aggregates)
        .orderBy(id_hash)
        .limit(sample_size)
    )
