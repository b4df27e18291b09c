"""Tests for approximate nearest neighbour search against an exact search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import neighbours
from creditloom.llm.kmeans_tree import KMeansTree
from creditloom.llm.neighbours import build_index, calibrate, nearest_neighbours, search
from tests.llm.plain_versions import recall_at_k
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, make_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def test_best_bin_traversal_visits_every_leaf_once_and_query_leaf_early():
    rng = np.random.default_rng(0)
    centres = np.eye(16) * 10
    sample = np.repeat(centres, 30, axis=0) + rng.normal(size=(480, 16))
    tree = KMeansTree.fit(sample, branching=4, leaf_size=40)
    for centre, leaf in zip(centres, tree.leaves_of(centres)):
        visit_order = list(tree.best_bins(centre))
        assert sorted(visit_order) == sorted(set(tree.leaves_of(sample)))
        assert leaf in visit_order[:3]


def test_recall_with_unequal_norms_and_heavily_duplicated_vector(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 12))[rng.integers(40, size=3000)]
    vectors = (vectors + 0.3 * rng.normal(size=(3000, 12))) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    vectors[::3] = vectors[0] * 2
    vectors = vectors.astype(np.float32)
    embeddings = make_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    queries = embeddings.filter(F.col("vec_id") % 10 == 0)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 70)

    index = build_index(embeddings, sample_rows=1000, leaf_size=10, shard_rows=300)
    shard_sizes = [
        row["count"] for row in index.vectors.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 400
    calibration = calibrate(index, queries, k=10, sample_queries=100)
    assert (
        calibration.recall >= 0.95 and calibration.leaves < len(index.layout.tree) / 3
    )
    actual = search(index, queries, 10, calibration.leaves).collect()
    assert recall_at_k(actual, vectors, range(0, 3000, 10), 10) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -1]),
        (2, [2, -1]),
        (3, [-1, 0]),
        (None, [9, 9]),
    ]
    rows += enumerate(
        [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1], [1, 1, 1]], 4
    )
    embeddings = with_conflicting_columns(make_df(spark, EMBEDDING_SCHEMA, rows))
    actual = nearest_neighbours(
        embeddings, embeddings.filter("vec_id = 0 OR vec_id > 3")
    )
    assert_rows(actual, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


def test_mixed_dimension_vectors_match_within_their_own_dimension(spark):
    embeddings = make_df(
        spark,
        EMBEDDING_SCHEMA,
        enumerate([[1, 2, 3], [1, 0], [0, 0, 2], [3, 1], [2, 2]]),
    )
    actual = nearest_neighbours(embeddings, embeddings.filter("vec_id < 2"))
    assert_rows(actual, [(0, 1, 2, 6.0), (1, 1, 3, 3.0), (1, 2, 4, 2.0)])
    with pytest.raises(ValueError, match=r"lengths \[2, 3\]"):
        build_index(embeddings)


def test_empty_embeddings(spark):
    queries = make_df(spark, EMBEDDING_SCHEMA, [(1, [1.0])])
    assert (
        nearest_neighbours(make_df(spark, EMBEDDING_SCHEMA, []), queries).count() == 0
    )
