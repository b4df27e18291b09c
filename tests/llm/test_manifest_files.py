"""Tests for saving, loading and diffing manifests. All tampered data is synthetic."""

import shutil

import pytest

from creditloom.llm.manifest_files import (
    METADATA_FILE,
    RootMismatchError,
    diff_manifests,
    load_manifest,
    save_manifest,
)
from creditloom.llm.merkle import TreeShape, build_manifest
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.test_merkle import expected_proofs
from tests.support import assert_rows

ROWS = [
    *make_edge_case_documents(),
    *[(n, f"text {n}", "en", f"source {n % 3}") for n in range(100, 130)],
]


@pytest.fixture(scope="module")
def release(spark):
    return build_manifest(
        with_conflicting_columns(documents(spark, ROWS)), shape=TreeShape(3, 2)
    )


def test_saved_manifest_round_trips_and_is_never_overwritten(spark, release, out):
    root = save_manifest(release, out)
    assert_rows(
        load_manifest(spark, out, root).proofs(), expected_proofs(ROWS, fanout=3)
    )
    with pytest.raises(FileExistsError):
        save_manifest(release, out)


def test_load_rejects_manifest_with_removed_leaf(spark, release, out):
    save_manifest(release, f"{out}/true")
    leaves = spark.read.parquet(f"{out}/true/leaves")
    leaves.filter("NOT doc_id <=> 100").write.parquet(f"{out}/forged/leaves")
    with pytest.raises(FileNotFoundError):
        load_manifest(spark, f"{out}/forged")
    shutil.copy(f"{out}/true/{METADATA_FILE}", f"{out}/forged")
    with pytest.raises(RootMismatchError):
        load_manifest(spark, f"{out}/forged")


def test_empty_manifest_does_not_match_trusted_root(spark, release, out):
    assert save_manifest(build_manifest(documents(spark, [])), out) is None
    with pytest.raises(RootMismatchError, match="lead to None"):
        load_manifest(spark, out, release.root())


def test_diff_reports_altered_removed_and_added_rows(spark, release):
    unchanged = [row for row in ROWS if row[0] not in (100, 101, 102)]
    edited = (100, "Text 100", "en", "source 1")
    moved = (101, "text 101", "en", "new source")
    corpus = documents(
        spark, [*unchanged, edited, moved, ROWS[-1], ROWS[-1], (None, "added")]
    )
    assert_rows(
        diff_manifests(release, build_manifest(corpus, shape=release.shape)),
        [
            (100, 1, 1, "ALTERED"),
            (101, 1, 1, "ALTERED"),
            (102, 1, 0, "REMOVED"),
            (129, 0, 2, "ADDED"),
            (None, 0, 1, "ADDED"),
        ],
    )
    unlisted = release.unlisted(with_conflicting_columns(corpus)).select(
        "doc_id", "surplus"
    )
    assert_rows(unlisted, [(100, 1), (101, 1), (129, 2), (None, 1)])
    assert diff_manifests(release, release).collect() == []
