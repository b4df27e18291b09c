"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so query plans stay short and a lost executor
costs at most part of one iteration. All joins use `lookup_join`, which spreads the edges of
high-degree nodes across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import union_by_name
from creditloom.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected bigint edges (`a`, `b`) with its `component`.

    A component is identified by one of its nodes. This uses randomised contraction (Boegeholz,
    Brand and Todor, "In-database connected component analysis", 2020): every node merges into its
    neighbour with the lowest hash, which removes a constant fraction of the nodes per iteration,
    even on long chains of consecutive ids.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    contractions = []
    while True:
        contractions.append(
            materialize(
                _choose_representatives(edges, seed=len(contractions)), "leaders"
            )
        )
        edges = materialize(_contract_edges(edges, contractions[-1]), "edges")
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        resolved_labels = materialize(labels.toDF("component", "_later"), "labels")
        labels = lookup_join(
            contraction, resolved_labels, ["component"], spread_by=["node"]
        ).select("node", F.coalesce("_later", "component").alias("component"))
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    a, b = F.col("a"), F.col("b")
    min_hash_node = F.when(
        F.xxhash64(a, F.lit(seed)) < F.xxhash64(b, F.lit(seed)), a
    ).otherwise(b)
    return (
        edges.select(
            F.explode(F.array(a, b)).alias("node"), min_hash_node.alias("candidate")
        )
        .groupBy("node")
        .agg(
            F.min_by("candidate", F.xxhash64("candidate", F.lit(seed))).alias(
                "component"
            )
        )
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    joined = lookup_join(
        edges, representatives.toDF("a", "leader_a"), ["a"], spread_by=["b"]
    )
    joined = lookup_join(
        joined,
        representatives.toDF("b", "leader_b"),
        ["b"],
        spread_by=["a"],
        sample_from=edges,
    )
    endpoint_cols = ("leader_a", "leader_b")
    return (
        joined.select(
            F.least(*endpoint_cols).alias("a"), F.greatest(*endpoint_cols).alias("b")
        )
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in a forest of (`node`, `parent`) edges.

    Roots have no row in `edges` or in the result. This uses pointer jumping: in each iteration,
    every unresolved node follows its ancestor's pointer, doubling the distance covered. Resolved
    nodes are not written again. A cycle raises ValueError.
    """
    unresolved = materialize(
        edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("depth"),
        ),
        "walk",
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = union_by_name([unresolved, *resolved]).toDF(
            "root", "_next", "_further"
        )
        updated = materialize(
            lookup_join(unresolved, ancestors, ["root"], spread_by=["node"]).select(
                "node",
                F.coalesce("_next", "root").alias("root"),
                (F.col("depth") + F.coalesce("_further", F.lit(0))).alias("depth"),
                # An ancestor whose pointer spans less than a full jump already points to the root.
                F.col("_further").eqNullSafe(F.col("depth")).alias("_is_walking"),
            ),
            "walk",
        )
        any_unresolved, all_unresolved = updated.agg(
            F.max("_is_walking"), F.min("_is_walking")
        ).first()
        if all_unresolved:
            raise ValueError("the links hold a cycle")
        resolved.append(updated.filter(~F.col("_is_walking")).drop("_is_walking"))
        if not any_unresolved:
            return union_by_name(resolved)
        unresolved = updated.filter("_is_walking").drop("_is_walking")
