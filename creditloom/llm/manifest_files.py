"""Save and load the Merkle manifest of a corpus release, and diff manifests between releases.

A saved manifest consists of a Parquet table of leaves and a small metadata file with the root hash.
Loading rebuilds the trees from the leaf hashes, so any modified, added or removed leaf produces a
different root. Anyone with write access to the folder can also rewrite the metadata, so store the
root separately and pass it in when loading.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.merkle import (
    LEAF_COLUMNS,
    Manifest,
    TreeShape,
    build_manifest_from_leaves,
)
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import diff_rows
from creditloom.runtime import materialize
from creditloom.sources.files import Folder

METADATA_FILE = "manifest.json"


class RootMismatchError(ValueError):
    """The root recomputed from a saved manifest's leaves does not match the expected root."""


def save_manifest(manifest: Manifest, path: str) -> str | None:
    """Write a manifest to a new or empty folder and return its root, or None if it has no rows.

    The metadata file is written last, so its absence indicates an incomplete write.
    """
    folder = Folder(manifest.leaves.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    manifest.leaves.select(*LEAF_COLUMNS).write.parquet(f"{folder.path}/leaves")
    root = manifest.root()
    metadata = {
        "root": root,
        "fields": list(manifest.fields),
        "shape": asdict(manifest.shape),
    }
    folder.write_text(METADATA_FILE, json.dumps(metadata, indent=2))
    return root


def load_manifest(spark: SparkSession, path: str, root: str | None = None) -> Manifest:
    """Load a saved manifest and verify its root.

    Raises RootMismatchError if the recomputed root differs from `root` (default: the saved root).
    """
    folder = Folder(spark, path)
    if not folder.has(METADATA_FILE):
        raise FileNotFoundError(f"no complete manifest has been saved at {path}")
    metadata = json.loads(folder.read_text(METADATA_FILE))
    leaves = spark.read.parquet(f"{folder.path}/leaves")
    manifest = build_manifest_from_leaves(
        leaves, metadata["fields"], TreeShape(**metadata["shape"])
    )
    actual_root = manifest.root()
    expected_root = metadata["root"] if root is None else root
    if actual_root != expected_root:
        raise RootMismatchError(
            f"the leaves at {path} lead to {actual_root}, not {expected_root}"
        )
    return manifest


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return `rows_removed`, `rows_added` and the `change` type for each changed `doc_id`.

    `change` is ADDED, REMOVED, or ALTERED if the id has both added and removed rows (e.g. after
    moving to another source). Duplicates are counted, and null is treated as a regular id. No text
    is read, and sources with the same subroot in both manifests are skipped.
    """
    if list(old.fields) != list(new.fields):
        raise ValueError("manifests of different fields cannot be compared")
    subroots = [
        m.partitions.filter("partition = 0")["tree", "subroot"] for m in (old, new)
    ]
    changed_trees = materialize(
        diff_rows(*subroots).select("tree").distinct(), "changed-sources"
    )
    candidate_leaves = [
        lookup_join(m.leaves, changed_trees, ["tree"], ["position"], "inner").select(
            *LEAF_COLUMNS
        )
        for m in (old, new)
    ]
    counts = [
        F.sum(F.when(F.col("side") == side, F.col("surplus")).otherwise(0)).alias(name)
        for side, name in (("LEFT", "rows_removed"), ("RIGHT", "rows_added"))
    ]
    change = F.when(F.col("rows_removed") == 0, "ADDED").when(
        F.col("rows_added") == 0, "REMOVED"
    )
    counts_by_id = diff_rows(*candidate_leaves).groupBy("doc_id").agg(*counts)
    return counts_by_id.withColumn("change", change.otherwise("ALTERED"))
