"""Queries that run the corpus operators with production settings on full tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import quality_rules, secret_scan, warc
from creditloom.llm.corpus import read_table
from creditloom.llm.line_dedup import remove_repeated_chunks
from creditloom.llm.neighbours import nearest_neighbours
from creditloom.llm.recipe import sample_source_mix, grade_by_labels, pack_documents
from creditloom.llm.simhash import find_near_duplicate_groups
from creditloom.llm.substring_dedup import remove_repeated_substrings
from creditloom.runtime import materialize, create_temp_folder


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50+ byte substrings seen in earlier documents; return stats and the output's hash."""
    deduped = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_length=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and `kept` flag."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    graded = grade_by_labels(documents, labels)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and rule results, using cutoffs calibrated per language."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metrics = materialize(
        quality_rules.measure_documents(documents, stratum="lang"), "measures"
    )
    holdout = labels.select("doc_id", (F.col("quality") == 1).alias("is_good"))
    cutoffs = quality_rules.calibrate_cutoffs(metrics, holdout)
    return quality_rules.apply_cutoffs(metrics, cutoffs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then list the records."""
    warc_dir = create_temp_folder(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return warc.list_records(warc.read_warc(spark, warc_dir)).select(
        warc.parse_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id(F.col("refers_to")).alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the weighted source mix."""
    sampled = sample_source_mix(read_table(spark, data_dir, "documents"))
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    return sampled.select(
        "key.doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by known pattern, a hash of those spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", spans)

    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    documents = read_table(spark, data_dir, "documents")
    return secret_scan.find_secrets(documents, whole_matches=True).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
