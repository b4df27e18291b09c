"""Default training corpus recipe: quality threshold, source weights and sequence length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import mixing
from creditloom.llm.packing import assemble_sequences, pack_pieces
from creditloom.llm.quality_model import fit_quality_model, grade_documents
from creditloom.llm.tokens import default_tokenizer_file, tokenize_into_pieces
from creditloom.operators.sequences import look_back, total

JUNK, TOXIC, CLEAN = 0, 1, 2

# Assumes that keeping a bad document costs four times as much as dropping a clean one.
MIN_CLEAN_PROBABILITY = 0.8

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3

SEQUENCE_TOKENS = 2048

# Composite key that uniquely identifies a piece after mixing has upsampled documents.
COPY_KEY = ("doc_id", "copy", "piece")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map `labels` to grades: junk, well-formed but toxic, or clean; null if undetermined."""
    quality, toxic = F.col("quality"), F.col("toxic")
    toxicity_grade = F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    grade = F.when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def grade_by_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on `labels` and grade the documents, flagging likely clean ones as `kept`."""
    model = fit_quality_model(documents, labels_to_ratings(labels))
    return grade_documents(documents, model, CLEAN, MIN_CLEAN_PROBABILITY)


def sample_source_mix(documents: DataFrame) -> DataFrame:
    """Run `sample_mix` with the corpus word count as budget and cyclic source weights 5, 2, 1."""
    sizes = mixing.measure_sizes(documents)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.sample_mix(
        sizes, mixing.compute_source_targets(sizes, weights, max_repeats=MAX_REPEATS)
    )


def pack_documents(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the training sequence layout: each piece's position and token id checksum."""
    return pack_pieces(
        _tokenize_with_checksums(documents, tokenizer_file).drop("ids"), SEQUENCE_TOKENS
    )


def pack_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return a layout with the `pack_documents` columns, followed by `copy` and token `ids`.

    `copy` is a 0-based row number within each `doc_id`, so (`doc_id`, `copy`, `piece`) is unique.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    numbered = look_back(texts, ["doc_id"], ["text_hash"], {"copy": total(F.lit(1))})
    pieces = _tokenize_with_checksums(
        numbered.fillna(0, "copy"), tokenizer_file, "copy"
    )
    packed = pack_pieces(pieces, SEQUENCE_TOKENS, COPY_KEY)
    return packed.select(*packed.drop("copy", "ids").columns, "copy", "ids")


def build_training_sequences(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Build training sequences of token ids using the same layout as `pack_documents`."""
    pieces = _tokenize_with_checksums(documents, tokenizer_file).drop("ids_crc32")
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


def _tokenize_with_checksums(
    documents: DataFrame, tokenizer_file: str | None, *passthrough_cols: str
) -> DataFrame:
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    pieces = tokenize_into_pieces(
        documents, tokenizer_file, SEQUENCE_TOKENS, carried=passthrough_cols
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
