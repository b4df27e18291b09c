"""Merkle manifest of a corpus: a single root hash and an inclusion proof for each row.

Each source's rows are the leaves of one tree, and the per-source subroots are the leaves of a
top-level tree. Each run of `fanout` consecutive nodes (possibly fewer at the end of a level) is
hashed into a parent until one node remains. Digests are lowercase hex SHA-256, concatenated as text.

A tree's leaves are split into aligned partitions, each of which hashes its lower levels locally.
The upper levels use a butterfly exchange: in round r, partitions whose indices differ only in
digit r exchange their subtree roots. Each records the sibling hashes as a proof step and computes
the common parent independently. After the last round every partition has the root and its proof
path, so no top-down pass is needed and no group ever has more than `fanout` members.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.corpus import null_safe_key, null_to_empty, replicate_rows
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import diff_rows
from creditloom.operators.sequences import look_back, total
from creditloom.runtime import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEAF_COLUMNS = ("doc_id", "source", "leaf")

_DIGEST_CHARS = 64
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"
_PARTITION_KEYS = ["tree", "partition"]


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as `<byte length>:<text>`, or as `-` if null."""
    texts = [F.col(name).cast("string") for name in fields]
    encoded = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return _sha256(F.concat(*[F.coalesce(field, F.lit("-")) for field in encoded]))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf. Each proof step holds the siblings `before` and `after`."""
    return F.aggregate(
        proof, leaf, lambda node, step: _sha256(F.concat(step.before, node, step.after))
    )


@dataclass(frozen=True)
class TreeShape:
    """Tree parameters: up to `fanout` children per node, and `local_levels` hashed per partition.

    Only the fanout affects digests and proofs.
    """

    fanout: int = 16
    local_levels: int = 2

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.local_levels < 1:
            raise ValueError(
                "a tree needs a fanout of at least 2 and at least one local level"
            )

    @property
    def partition_leaves(self) -> int:
        """The number of leaves in a full partition."""
        return self.fanout**self.local_levels


@dataclass(frozen=True)
class Manifest:
    """The `leaves` with their positions, and the per-partition data needed to build their proofs.

    A proof is about 50 times the size of a leaf, so proofs are only expanded after all shuffles.
    """

    leaves: DataFrame
    partitions: DataFrame
    fields: Sequence[str]
    shape: TreeShape

    def root(self) -> str | None:
        """Return the root hash of the corpus, or None if the corpus is empty."""
        return next((row.root for row in self.partitions.select("root").take(1)), None)

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `source`, `leaf`, `subroot`, `root` and `proof` per manifest row."""
        return self._with_proofs(self.leaves)

    def verify(self, documents: DataFrame) -> DataFrame:
        """Return `proofs` with each row's `folded_root` recomputed from the current `documents`.

        A row is `verified` if that matches the root. If its id is missing, `folded_root` is null.
        If several documents share the id, an unchanged one is preferred, then the smallest digest.
        """
        join_key = null_safe_key("doc_id").alias("id")
        actual = documents.select(join_key, leaf_hash(self.fields).alias("leaf"))
        actual = materialize(actual, "found-leaves")
        actual_hashes = actual.groupBy("leaf").agg(F.lit(True).alias("is_unchanged"))
        min_hash_by_id = actual.groupBy("id").agg(F.min("leaf").alias("namesake"))
        expected = self.leaves.select("*", join_key)
        joined = lookup_join(expected, actual_hashes, ["leaf"], ["position"])
        joined = lookup_join(
            joined, min_hash_by_id, ["id"], ["position"], sample_from=expected
        )
        current_hash = F.when(F.col("is_unchanged"), F.col("leaf")).otherwise(
            F.col("namesake")
        )
        return (
            self._with_proofs(joined, current_hash.alias("folded_root"))
            .withColumn(
                "folded_root",
                compute_root_from_proof(F.col("folded_root"), F.col("proof")),
            )
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
        )

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return leaves more frequent in `documents` than in the manifest, with their `surplus`.

        These are the added, duplicated and modified rows. `verify` only checks manifest rows.
        """
        diff = diff_rows(_build_leaves(documents, self.fields), self.leaves)
        return diff.filter(F.col("side") == "LEFT").drop("side")

    def _with_proofs(self, leaves: DataFrame, *extra_cols: Column) -> DataFrame:
        proof = _build_full_proof(self.shape).alias("proof")
        return leaves.join(self.partitions, _PARTITION_KEYS).select(
            "doc_id", "source", "leaf", "subroot", "root", proof, *extra_cols
        )


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Hash the `fields` of every row and build the Merkle trees, materialized to shared storage.

    Within a source, leaves are sorted by `doc_id` (nulls last), with ties broken by digest.
    Sources are sorted by their UTF-8 bytes (nulls first). A single leaf is its own root.

    Null and empty fields hash differently. Text of any length is hashed in full on the map side
    and never shuffled. Each duplicate row gets its own leaf. Other columns are ignored, and empty
    input produces a manifest with no leaves.
    """
    return build_manifest_from_leaves(_build_leaves(documents, fields), fields, shape)


def build_manifest_from_leaves(
    digests: DataFrame, fields: Sequence[str], shape: TreeShape
) -> Manifest:
    """Build a manifest from rows that already have the `LEAF_COLUMNS`. See `build_manifest`."""
    leaf_counts = digests.groupBy(
        null_safe_key("source").alias("tree"),
        "source",
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        "leaf",
    ).agg(F.count("*").alias("copies"))
    leaves = _place(
        materialize(leaf_counts, "leaf-hashes"), ["lacks_id", "doc_id", "leaf"], shape
    )
    partitions = _build_trees(leaves, shape)

    first_leaves = leaves.filter(F.col("position") == 0).select(
        *_PARTITION_KEYS, "source"
    )
    subroots = first_leaves.join(
        partitions.filter(F.col("partition") == 0), _PARTITION_KEYS
    ).select(
        F.lit(0).alias("tree"),
        F.col("tree").alias("source_tree"),
        F.col("source").isNotNull().alias("is_named"),
        null_to_empty("source").alias("name"),
        F.col("root").alias("leaf"),
        F.lit(1).alias("copies"),
    )
    sources = _place(materialize(subroots, "subroots"), ["is_named", "name"], shape)
    source_proofs = sources.join(_build_trees(sources, shape), _PARTITION_KEYS).select(
        F.col("source_tree").alias("tree"),
        _build_full_proof(shape).alias("source_proof"),
        "root",
    )
    with_root = lookup_join(
        partitions.withColumnRenamed("root", "subroot"),
        materialize(source_proofs, "source-proofs"),
        ["tree"],
        spread_by=["partition"],
    ).withColumn("upper_proof", F.concat("upper_proof", "source_proof"))
    return Manifest(leaves, with_root.drop("source_proof"), fields, shape)


def _build_leaves(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    return documents.select("doc_id", "source", leaf_hash(fields).alias("leaf"))


def _place(leaves: DataFrame, order_by: Sequence[str], shape: TreeShape) -> DataFrame:
    """Expand leaves into `copies` rows and assign each a `position` and `partition` in its tree."""
    ranked = look_back(leaves, ["tree"], order_by, {"earlier": total("copies")})
    positioned = (
        replicate_rows(ranked, "copies")
        .withColumn("position", F.coalesce("earlier", F.lit(0)) + F.col("copies"))
        .withColumn("partition", _int_div("position", shape.partition_leaves))
    )
    return materialize(positioned.drop("earlier", "copies"), "leaves")


def _build_trees(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Compute each partition's sibling `runs` per local level, `upper_proof` and `root`."""
    sizes = materialize(
        leaves.groupBy("tree").agg(F.count("*").alias("n_leaves")), "tree-sizes"
    )
    sorted_leaves = F.sort_array(F.collect_list(F.struct("position", "leaf"))).leaf
    grouped = leaves.groupBy(*_PARTITION_KEYS).agg(sorted_leaves.alias("nodes"))
    local = lookup_join(grouped, sizes, ["tree"], ["partition"], sample_from=leaves)
    local = materialize(_hash_local_levels(local, shape), "local-levels")

    max_leaves = sizes.agg(F.max("n_leaves")).first()[0] or 0
    strides = [shape.fanout**n for n in range(max_leaves.bit_length())]
    strides = [
        stride for stride in strides if stride * shape.partition_leaves < max_leaves
    ]
    partitions = local.drop("runs").unionByName(
        _build_padding_partitions(sizes, strides, shape), allowMissingColumns=True
    )
    partitions = partitions.withColumn("upper_proof", F.array().cast(_PROOF_SCHEMA))
    for stride in strides:
        partitions = _exchange_sibling_hashes(partitions, stride, shape)
    upper = partitions.select(
        *_PARTITION_KEYS, "upper_proof", F.col("node").alias("root")
    )
    return materialize(
        local.select(*_PARTITION_KEYS, "runs").join(upper, _PARTITION_KEYS),
        "partitions",
    )


def _hash_local_levels(partitions: DataFrame, shape: TreeShape) -> DataFrame:
    """Reduce each partition's `nodes` to one `node`, and keep the `runs` that were hashed."""
    nodes, runs = F.col("nodes"), F.col("runs")
    level_runs = F.transform(
        F.sequence(F.lit(1), F.size(nodes), F.lit(shape.fanout)),
        lambda start: F.concat_ws("", F.slice(nodes, start, shape.fanout)),
    )
    partitions = partitions.withColumn("runs", F.array().cast("array<array<string>>"))
    for level in range(shape.local_levels):
        has_level = F.col("n_leaves") > shape.fanout**level
        partitions = partitions.withColumn(
            "runs", F.when(has_level, F.array_append(runs, level_runs)).otherwise(runs)
        ).withColumn(
            "nodes",
            F.when(has_level, F.transform(runs[level], _sha256)).otherwise(nodes),
        )
    return partitions.select(
        *_PARTITION_KEYS, "n_leaves", "runs", nodes[0].alias("node")
    )


def _build_padding_partitions(
    sizes: DataFrame, strides: Sequence[int], shape: TreeShape
) -> DataFrame:
    """Build empty partitions to pad each tree's last subtree; always fewer than the real ones.

    They receive that subtree's root during the exchange like its other partitions, and pass it to
    the groups in which the subtree would otherwise have no member.
    """
    n_partitions = _int_div(F.col("n_leaves") - 1, shape.partition_leaves) + 1
    last_stride = F.coalesce(
        *[F.when(n_partitions > n, n) for n in reversed(strides)], F.lit(1)
    )
    padding = replicate_rows(
        sizes.withColumn("partition", F.pmod(-n_partitions, last_stride)), "partition"
    )
    return padding.withColumn("partition", n_partitions + F.col("partition"))


def _exchange_sibling_hashes(
    partitions: DataFrame, stride: int, shape: TreeShape
) -> DataFrame:
    """Run one butterfly round: partitions `stride` apart exchange `node` and hash their parent."""
    digit = _int_div("partition", stride) % shape.fanout
    sibling_window = (
        Window.partitionBy("tree", F.col("partition") - digit * stride)
        .orderBy("partition")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    run = F.col("run")
    node = F.col("node")
    proof = F.col("upper_proof")
    has_parent = (F.col("n_leaves") > stride * shape.partition_leaves) & (run != "")
    updates = {
        "node": F.when(has_parent, _sha256(run)).otherwise(node),
        "upper_proof": F.when(
            has_parent, F.concat(proof, F.array(_build_proof_step(run, digit)))
        ).otherwise(proof),
    }
    exchanged = partitions.withColumn(
        "run", F.concat_ws("", F.collect_list(node).over(sibling_window))
    )
    return exchanged.withColumns(updates).drop("run")


def _build_full_proof(shape: TreeShape) -> Column:
    """Build the proof for a leaf joined to its partition: local steps, then `upper_proof`."""
    leaf_offset = F.col("position") % shape.partition_leaves
    steps = []
    for level in range(shape.local_levels):
        node_index = _int_div(leaf_offset, shape.fanout**level)
        run = F.get(
            F.get("runs", level), _int_div(node_index, shape.fanout).cast("int")
        )
        steps.append(_build_proof_step(run, node_index % shape.fanout))
    return F.concat(F.slice(F.array(*steps), 1, F.size("runs")), "upper_proof")


def _build_proof_step(run: Column, index: Column) -> Column:
    """Split a run of sibling digests into those before and after the one at `index`."""
    start = (index * _DIGEST_CHARS).cast("int")
    data = run.cast("binary")
    before = F.substr(data, F.lit(1), start)
    after = F.substr(data, start + _DIGEST_CHARS + 1)
    return F.struct(
        before.cast("string").alias("before"), after.cast("string").alias("after")
    )


def _int_div(dividend: Column | str, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
