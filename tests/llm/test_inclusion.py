"""Tests for row-level Merkle inclusion proofs. All tampered and forged data is synthetic."""

import pytest
from pyspark.sql import functions as F

from creditloom.llm.inclusion import attach_proofs, verify_proofs
from creditloom.llm.merkle import TreeShape, build_manifest
from tests.llm import plain_versions as plain
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, assert_rows, make_df, physical_plan, settings

UNLISTED_DOC = (99, "never listed", "en", "web")
DOC_QUOTING_LEAF = (50, f"see {plain.leaf_of(*UNLISTED_DOC)}!", "en", "web")
ROWS = [*make_edge_case_documents(), DOC_QUOTING_LEAF]

PROOF_SCHEMA = f"{DOCUMENT_SCHEMA}, proof array<struct<before: string, after: string>>"


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(documents(spark, ROWS), shape=TreeShape(2, 1))


def test_listed_rows_verify_exactly_once_and_unlisted_rows_fail(spark, manifest):
    shard = with_conflicting_columns(documents(spark, [*ROWS, UNLISTED_DOC]))
    with settings(spark, NO_BROADCAST):
        with_proofs = attach_proofs(shard.withColumn("proof", F.lit("mine")), manifest)
        result = verify_proofs(with_proofs, manifest.root())
        expected = [*((row[0], "mine", True) for row in ROWS), (99, "mine", False)]
        assert_rows(result.select("doc_id", "leaf", "verified"), expected)
    assert result.columns == [*shard.columns, "proof", "verified"]


def test_altered_rows_and_malformed_or_forged_proofs_fail(spark):
    root, proof = next(
        rest[-2:] for row, *rest in plain.manifest(ROWS) if row == DOC_QUOTING_LEAF
    )
    forged = [("2:503:web2:en-69:see ", "!"), *proof]
    assert plain.folded(plain.leaf_of(*UNLISTED_DOC), forged) == root
    cases = [
        (DOC_QUOTING_LEAF, proof),
        ((50, "altered", "en", "web"), proof),
        (UNLISTED_DOC, forged),
        *(
            (DOC_QUOTING_LEAF, malformed)
            for malformed in (None, [], [None], [(None, "")], proof[1:])
        ),
    ]
    shard = make_df(spark, PROOF_SCHEMA, [(*row, None, steps) for row, steps in cases])
    result = verify_proofs(shard, root)
    assert [row.verified for row in result.collect()] == [True] + [False] * 7
    assert "Exchange" not in physical_plan(result)
    assert (
        verify_proofs(shard, plain.sha256("another corpus"))
        .filter("verified")
        .isEmpty()
    )


def test_empty_input(spark, manifest):
    assert verify_proofs(
        attach_proofs(documents(spark, []), manifest), manifest.root()
    ).isEmpty()
