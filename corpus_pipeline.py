"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All stages except the last return documents.

Every stage treats null text as empty, sorts null ids last, treats a null source as a separate
source, drops extra columns, and returns empty output for empty input. Duplicate rows are handled
identically by the first two stages and deduplicated by the third, which selects a row by value,
regardless of input order. Long texts are never truncated; only the last stage splits them, into
pieces that fit the sequence length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.corpus import DOCUMENT_COLUMNS, WORD_PATTERN, read_table
from creditloom.llm.line_dedup import remove_repeated_chunks
from creditloom.llm.mixing import apply_mix
from creditloom.llm.packing import assemble_sequences
from creditloom.llm.recipe import (
    COPY_KEY,
    sample_source_mix,
    grade_by_labels,
    pack_tokens,
)
from creditloom.llm.simhash import drop_near_duplicates
from creditloom.runtime import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic by a model trained on the `labels` table.

    If there are no labels, no documents are dropped.
    """
    scored_df = grade_by_labels(docs, read_table(spark, sf_dir, "labels"))
    return scored_df.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop documents left without words as a result."""
    deduped_df = remove_repeated_chunks(docs.select(*DOCUMENT_COLUMNS))
    should_keep = (F.col("n_chunks_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    return deduped_df.filter(should_keep).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their `doc_id`."""
    return apply_mix(docs.select(*DOCUMENT_COLUMNS), sample_source_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token `ids` and position; `copy` indexes the copies."""
    return pack_tokens(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_clean),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Stage]] = PIPELINE_STAGES,
    out: str | None = None,
) -> DataFrame:
    """Run `stages` on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Intermediate results last for the lifetime of the Spark application. To persist the training
    data, pass a new directory as `out`. The output has one row per sequence, with its `ids` and
    the `pieces` it contains.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    if out is not None:
        assemble_sequences(docs, COPY_KEY).write.parquet(out)
    return docs
