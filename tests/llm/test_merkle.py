"""Tests for butterfly-built Merkle proofs against a full reference tree, and for tamper detection."""

import random

import pytest
from pyspark.sql import functions as F

from creditloom.llm.merkle import (
    TreeShape,
    build_manifest,
    compute_root_from_proof,
    leaf_hash,
)
from tests.llm import plain_versions as plain
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, assert_rows, physical_plan, settings


def expected_proofs(rows, fanout=16):
    return [(row[0], row[3], *rest) for row, *rest in plain.manifest(rows, fanout)]


def test_leaf_hash_matches_known_encoding(spark):
    corpus = documents(spark, [(-12, "é:", None, "", 2)])
    assert corpus.select(leaf_hash()).first()[0] == plain.sha256("3:-120:-1:23:é:")


@pytest.mark.parametrize("shape", [TreeShape(2, 1), TreeShape(3, 2)], ids=str)
def test_proofs_across_tree_sizes_with_incomplete_last_subtrees(spark, shape):
    rows = [
        (100 * size + n, "text", "en", f"s{size}")
        for size in range(86)
        for n in range(size)
    ]
    with settings(spark, NO_BROADCAST):
        proofs = build_manifest(documents(spark, rows[::-1]), shape=shape).proofs()
        assert_rows(proofs, expected_proofs(rows, shape.fanout))
    assert proofs.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root")
    ).isEmpty()


def test_skewed_source_duplicate_rows_and_more_sources_than_fit_in_a_partition(spark):
    rng = random.Random(0)
    rows = [(rng.randrange(10**9), "text", "en", "hot") for _ in range(2900)]
    rows += [(5 * 10**8, "again", "en", "hot")] * 1500
    rows += [(n, None, None, f"source {n}") for n in range(300)]
    assert_rows(build_manifest(documents(spark, rows)).proofs(), expected_proofs(rows))


def test_edge_case_rows(spark):
    corpus = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    manifest = build_manifest(corpus)
    expected = expected_proofs(make_edge_case_documents())
    assert manifest.root() == expected[0][4]
    assert_rows(manifest.verify(corpus), [(*row, row[4], True) for row in expected])


def test_single_leaf_is_the_root(spark):
    leaf = plain.leaf_of(0, "only")
    assert_rows(
        build_manifest(documents(spark, ["only"])).proofs(),
        [(0, None, *[leaf] * 3, ())],
    )


def test_verification_detects_changed_moved_and_missing_rows(spark):
    rows = [(n, f"text {n}", "en", "ab"[n % 2]) for n in range(40)]
    manifest = build_manifest(documents(spark, rows))
    # Simulate tampering with synthetic rows.
    changed = (0, "Text 0", "en", "a")
    moved = (1, "text 1", "en", "a")
    result = manifest.verify(documents(spark, [changed, moved, *rows[3:]]))
    proofs = {row[0]: proof for row, *_, proof in plain.manifest(rows)}
    roots = [
        plain.folded(plain.leaf_of(*row), proofs[row[0]]) for row in (changed, moved)
    ]
    failed = result.filter("NOT verified").select("doc_id", "folded_root")
    assert_rows(failed, enumerate([*roots, None]))
    assert result.count() == 40 and "text#" not in physical_plan(result)


def test_empty_input(spark):
    manifest = build_manifest(documents(spark, []))
    assert (
        manifest.root() is None
        and manifest.verify(documents(spark, ["new"])).count() == 0
    )
