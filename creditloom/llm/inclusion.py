"""Merkle inclusion proofs for verifying a subset of corpus rows using only the root hash.

`Manifest.verify` requires every leaf of the corpus. Here each row includes its own proof instead,
so a shard can be verified locally, without a shuffle and without trusting the sender.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import holds
from creditloom.llm.merkle import (
    LEAF_FIELDS,
    Manifest,
    compute_root_from_proof,
    leaf_hash,
)
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import latest_per_key
from creditloom.runtime import materialize

_DIGEST_SEQUENCE_PATTERN = r"\A(?:[0-9a-f]{64})*+\z"


def attach_proofs(shard: DataFrame, manifest: Manifest) -> DataFrame:
    """Add each row's inclusion `proof`, or null if its leaf hash is not in the manifest.

    Proofs are built only for the requested rows. Duplicate rows all get the proof of their last
    leaf. Null fields and texts of any length are hashed as in `build_manifest`. An existing `proof`
    column is replaced and all other columns pass through. Empty input returns an empty DataFrame.
    """
    digest = leaf_hash(manifest.fields).alias("leaf")
    digests = materialize(shard.select(digest), "shard-leaves")
    requested_leaves = materialize(digests.distinct(), "asked-leaves")
    matched_leaves = lookup_join(
        manifest.leaves, requested_leaves, ["leaf"], ["position"], "inner"
    )
    deduplicated_leaves = latest_per_key(matched_leaves, ["leaf"], ["position"])
    proofs = Manifest(
        deduplicated_leaves, manifest.partitions, manifest.fields, manifest.shape
    ).proofs()
    proofs = materialize(proofs.select("leaf", "proof"), "shard-proofs")
    keyed_rows = shard.drop("proof").select(digest, F.struct("*").alias("row"))
    return lookup_join(keyed_rows, proofs, ["leaf"], sample_from=digests).select(
        "row.*", "proof"
    )


def verify_proofs(
    shard: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Add a `verified` flag: whether each row's `fields` and `proof` hash to the trusted `root`.

    This proves that a row is in the corpus, but not how many times. A null or malformed proof fails
    verification. Each row is verified independently and hashed in full, regardless of nulls or
    length. An existing `verified` column is replaced and all other columns pass through. Empty
    input returns an empty DataFrame.
    """
    proof = F.col("proof")
    matches_root = compute_root_from_proof(leaf_hash(fields), proof) == F.lit(root)
    return shard.withColumn(
        "verified", holds(F.forall(proof, _is_valid_proof_step) & matches_root)
    )


def _is_valid_proof_step(step: Column) -> Column:
    """Check that the step's siblings consist only of complete digests.

    Otherwise, a corpus text containing another row's digest could be used to forge that row's
    parent node.
    """
    return step.before.rlike(_DIGEST_SEQUENCE_PATTERN) & step.after.rlike(
        _DIGEST_SEQUENCE_PATTERN
    )
