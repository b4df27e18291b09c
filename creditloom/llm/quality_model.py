"""Document quality classifier: ordinal regression on hashed text features, trained on ratings."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import sample_ids, encode_utf8
from creditloom.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from creditloom.llm.text_features import extract_hashed_features

EXAMPLES_PER_TASK = 512

# Training rows per matrix multiplication block, chosen to keep temporary arrays small.
ROWS_PER_BLOCK = 128


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    feature_bits: int = 18,
    penalty: float = 0.01,
) -> OrdinalModel:
    """Fit a model to the integer `grade` of each `doc_id` in `ratings` (higher is better).

    Trains on the full text of up to `max_examples` rated documents, sampled by id hash, so the fit
    is deterministic and its memory use is independent of corpus size.

    Ratings with a null id, a null grade or no matching document are ignored. Examples are
    deduplicated by id, using the lowest grade. Null text is treated as empty. With fewer than two
    distinct grades, the model has no thresholds and grades all documents the same.
    """
    lowest_grade = F.min("grade").alias("grade")
    valid_ratings = (
        ratings.filter(F.col("grade").isNotNull())
        .groupBy("doc_id")
        .agg(lowest_grade)
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_ratings = sample_ids(valid_ratings, "doc_id", max_examples, lowest_grade)

    @F.arrow_udf("columns array<int>, values array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        indices, values = zip(
            *(extract_hashed_features(text.as_py(), feature_bits) for text in texts)
        )
        return pa.StructArray.from_arrays(
            map(pa.array, (indices, values)), ["columns", "values"]
        )

    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_ratings), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .repartition(math.ceil(max_examples / EXAMPLES_PER_TASK), "doc_id")
        .sortWithinPartitions("doc_id")
        .select(
            "doc_id", "grade", extract_features(encode_utf8("text")).alias("features")
        )
        .toArrow()
        .flatten()
    )
    blocks = [
        SparseRows(
            arrays.list_sizes(batch["features.columns"]),
            arrays.flatten_lists(batch["features.columns"]),
            arrays.flatten_lists(batch["features.values"]),
        )
        for batch in examples.to_batches(ROWS_PER_BLOCK)
    ]
    return fit_ordinal(blocks, examples["grade"].to_numpy(), 2**feature_bits, penalty)


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score documents with `model`, adding `expected_grade`, `tail_probability` and `kept`.

    `tail_probability` is P(grade >= `min_grade`), and `kept` is true when it is at least
    `min_probability`. No shuffle is required.

    Null text is treated as empty, and identical texts get identical grades. Existing output columns
    are overwritten. A model fitted on no ratings predicts a null grade and keeps every document.
    """
    tail_probs = {
        grade: 1 / (1 + F.exp(threshold - F.col("expected_grade")))
        for grade, threshold in zip(model.grades[1:], model.thresholds)
    }
    lowest_grade = model.grades[0] if model.grades else None
    expected = F.lit(lowest_grade).cast("double")
    for prev_grade, grade in pairwise(model.grades):
        expected += (grade - prev_grade) * tail_probs[grade]
    if lowest_grade is None or min_grade <= lowest_grade:
        tail_prob = F.lit(1.0)
    else:
        tail_prob = next(
            (tail_probs[grade] for grade in tail_probs if grade >= min_grade),
            F.lit(0.0),
        )

    # Hold the raw score in `expected_grade` to avoid adding a temporary column.
    scored = documents.withColumn(
        "expected_grade", _score_text(model.weights, encode_utf8("text"))
    )
    return scored.withColumns(
        {
            "expected_grade": expected,
            "tail_probability": tail_prob,
            "kept": tail_prob >= min_probability,
        }
    )


def _score_text(weights: np.ndarray, text_col: Column) -> Column:
    feature_bits = len(weights).bit_length() - 1

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = (
            extract_hashed_features(text.as_py(), feature_bits) for text in texts
        )
        return pa.array(
            [weights[indices] @ values for indices, values in features], pa.float64()
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the score.
    return score.asNondeterministic()(text_col)
