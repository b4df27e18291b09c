"""Tests for ordinal model parameter recovery and classifier accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm.corpus import read_table
from creditloom.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from creditloom.llm.quality_model import fit_quality_model, grade_documents
from creditloom.llm.recipe import (
    CLEAN,
    JUNK,
    MIN_CLEAN_PROBABILITY,
    TOXIC,
    labels_to_ratings,
)
from creditloom.llm.text_features import extract_hashed_features
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, sample_folder

RATING_SCHEMA = "doc_id bigint, grade int"
PREDICTION_COLUMNS = ("expected_grade", "tail_probability", "kept")


def test_known_weights_and_thresholds_are_recovered():
    rng = np.random.default_rng(0)
    weights = np.array([-2.0, 0.0, 1.0, 3.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    columns = rng.integers(4, size=20_000)
    grades = 10 * np.searchsorted(
        thresholds, weights[columns] + rng.logistic(size=20_000)
    )
    ones = np.ones(10_000, int)
    blocks = [SparseRows(ones, half, ones) for half in np.split(columns, 2)]
    model = fit_ordinal(blocks, grades, width=4, penalty=1e-6)
    assert model.grades == (0, 10, 20, 30)
    shift = model.weights[1]
    assert model.weights - shift == pytest.approx(weights, abs=0.15)
    assert np.array(model.thresholds) - shift == pytest.approx(thresholds, abs=0.15)


def test_features_cover_full_text_and_have_constant_norm():
    long_text = prose(0, 50_000).encode()
    for text in (b"", b"!", long_text):
        assert np.linalg.norm(extract_hashed_features(text, 18)[1]) == pytest.approx(2)
    assert set(extract_hashed_features(long_text + b" postscript", 18)[0]) > set(
        extract_hashed_features(long_text, 18)[0]
    )


def test_expected_grade_and_tail_probability_follow_from_thresholds(spark):
    model = OrdinalModel(
        np.zeros(16), grades=(1, 2, 5), thresholds=(-np.log(3), np.log(4))
    )
    corpus = documents(spark, ["any text"])
    for min_grade, tail_prob in ((1, 1.0), (2, 0.75), (4, 0.2), (6, 0.0)):
        prediction = (
            grade_documents(corpus, model, min_grade)
            .select(*PREDICTION_COLUMNS)
            .first()
        )
        assert prediction == (
            pytest.approx(1 + 0.75 + 3 * 0.2),
            pytest.approx(tail_prob),
            tail_prob >= 0.5,
        )


def test_grades_match_per_document_cumulative_link_reference(spark):
    weights = np.random.default_rng(1).normal(size=2**10)
    thresholds = np.array([-0.5, 0.7])
    model = OrdinalModel(
        weights, grades=(0, 1, 4), thresholds=tuple(thresholds.tolist())
    )
    for row in grade_documents(
        documents(spark, make_edge_case_documents()), model, 4, 0.3
    ).collect():
        columns, values = extract_hashed_features((row.text or "").encode(), 10)
        cumulative_probs = 1 / (1 + np.exp(weights[columns] @ values - thresholds))
        probs = np.diff([0, *cumulative_probs, 1])
        expected = (probs @ model.grades, probs[-1])
        assert (row.expected_grade, row.tail_probability) == pytest.approx(expected)
        assert row.kept == (probs[-1] >= 0.3)


def test_accuracy_on_held_out_labels(spark):
    folder = sample_folder("sf0.1")
    corpus, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    ratings = labels_to_ratings(labels)
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_quality_model(corpus, ratings.filter(~is_held_out), max_examples=2500)
    graded = grade_documents(
        corpus.join(ratings.filter(is_held_out), "doc_id"), model, CLEAN
    )
    means = graded.groupBy("grade").agg(
        F.avg(F.col("kept").cast("int")), F.avg("expected_grade")
    )
    keep_rates, mean_grades = zip(*(row[1:] for row in sorted(means.collect())))
    assert (
        keep_rates[CLEAN] >= 0.99
        and keep_rates[JUNK] <= 0.05
        and keep_rates[TOXIC] <= 0.25
    )
    assert mean_grades == pytest.approx((JUNK, TOXIC, CLEAN), abs=0.25)

    is_kept = F.col("tail_probability") >= MIN_CLEAN_PROBABILITY
    prod_keep_rates = dict(
        graded.groupBy("grade").agg(F.avg(is_kept.cast("int"))).collect()
    )
    assert (
        prod_keep_rates[CLEAN] >= 0.99
        and max(prod_keep_rates[JUNK], prod_keep_rates[TOXIC]) <= 0.1
    )


def test_edge_case_rows_and_ratings(spark):
    corpus = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    ratings = [
        (1, 0),
        (2, 0),
        (3, 1),
        (6, 1),
        (7, 1),
        (7, 0),
        (8, None),
        (None, 1),
        (99, 5),
    ]
    model = fit_quality_model(
        corpus, make_df(spark, RATING_SCHEMA, ratings), feature_bits=12
    )
    assert model.grades == (0, 1)
    graded = grade_documents(corpus, model, min_grade=1).collect()
    assert len(graded) == len(make_edge_case_documents()) and {
        row.score for row in graded
    } == {"mine"}
    predictions = {(row.text or "", row.expected_grade, row.kept) for row in graded}
    assert len(predictions) == len({row.text or "" for row in graded})
    assert {row.doc_id for row in graded if row.kept} - {8} == {3, 4, 6, None}


@pytest.mark.parametrize(
    "ratings, verdict", [([], (None, 1.0, True)), ([(0, 0)], (0.0, 0.0, False))]
)
def test_fewer_than_two_grades(spark, ratings, verdict):
    corpus = documents(spark, ["some words"])
    model = fit_quality_model(corpus, make_df(spark, RATING_SCHEMA, ratings))
    assert_rows(
        grade_documents(corpus, model, min_grade=1).select(*PREDICTION_COLUMNS),
        [verdict],
    )
    assert grade_documents(documents(spark, []), model, min_grade=1).count() == 0
