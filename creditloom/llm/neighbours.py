"""Approximate nearest neighbour search by inner product, on a k-means tree with calibrated recall.

The tree is fitted on a bounded sample, then every vector is assigned to a leaf. Leaves are
concatenated and split into equal-size shards, so a large leaf spans many shards and small leaves
share one. Each query traverses the tree and is routed only to the shards of the leaves it probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import sample_ids
from creditloom.llm.kmeans_tree import KMeansTree
from creditloom.llm.tasks import apply_cogrouped
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import union_by_name
from creditloom.runtime import materialize, get_shuffle_partitions

# A shard that receives more queries than this is searched by multiple tasks.
QUERIES_PER_TASK = 16_384

# Batch sizes for scoring queries and routing probes. These bound per-task memory.
QUERIES_PER_BATCH = 256
PROBES_PER_BATCH = 65_536

# Each calibration step multiplies the number of probed leaves by this factor.
PROBE_GROWTH_FACTOR = 1.1

_VECTOR_COLUMNS = ("vec_id", "embedding")
_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexLayout:
    """A k-means tree and the start offset of each leaf's vectors in the concatenated leaves."""

    tree: KMeansTree
    bounds: np.ndarray
    shard_rows: int

    def visits(self, query: np.ndarray, leaves: int, rows: int) -> np.ndarray:
        """Return the leaves to probe: the first `leaves`, and more until they hold `rows` vectors."""
        probed = []
        for leaf in self.tree.best_bins(query):
            probed.append(leaf)
            if rows > 0:
                rows -= self.bounds[leaf + 1] - self.bounds[leaf]
            if len(probed) >= leaves and rows <= 0:
                break
        return np.array(probed, np.int32)


@dataclass(frozen=True)
class VectorIndex:
    """All valid `vectors` (`vec_id`, `embedding`, `leaf`, `shard`) and their `layout`."""

    vectors: DataFrame
    layout: IndexLayout

    @property
    def dimensions(self) -> int:
        """The dimension of the indexed vectors."""
        return self.layout.tree.centroids.shape[1]


@dataclass(frozen=True)
class Calibration:
    """The number of `leaves` to probe per query, and the resulting `recall` on a sample."""

    leaves: int
    recall: float


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, target_recall: float = 0.95
) -> DataFrame:
    """Index the `embeddings`, calibrate, and `search`. Both inputs need `vec_id` and `embedding`.

    A vector is skipped if its id is null, if it is null or all zeros, or if it contains a null or
    non-finite value. Inner products require equal dimensions, so a separate index is built for each
    query dimension. Rows with the same id and dimension are deduplicated, keeping the greatest
    vector. Other columns are ignored. The result is empty if either input is empty.
    """

    def index_and_search(dimensions: int) -> DataFrame:
        index = build_index(embeddings, dimensions=dimensions)
        return search(
            index, queries, k, calibrate(index, queries, k, target_recall).leaves
        )

    return union_by_name(map(index_and_search, _get_distinct_dimensions(queries)))


def build_index(
    embeddings: DataFrame,
    sample_rows: int = 32_768,
    branching: int = 16,
    leaf_size: int = 64,
    shard_rows: int = 8192,
    dimensions: int | None = None,
) -> VectorIndex:
    """Assign every valid vector to a leaf and materialize the result to shared storage.

    The tree is fitted on at most `sample_rows` vectors, with at most `leaf_size` of them per leaf.
    A shard holds up to roughly `shard_rows` vectors. Raises ValueError if the vectors have mixed
    dimensions, unless `dimensions` specifies which to index.
    """
    if dimensions is None:
        dimensions, *other_dims = _get_distinct_dimensions(embeddings)
        if other_dims:
            raise ValueError(
                f"one index cannot hold vectors of lengths {[dimensions, *other_dims]}"
            )
    sample = _matrix(_sample_vectors(embeddings, dimensions, sample_rows), dimensions)
    sample = sample if len(sample) else np.zeros((1, dimensions))
    tree = KMeansTree.fit(sample, branching, leaf_size)

    @F.arrow_udf("int")
    def assign_leaf(batch: pa.Array) -> pa.Array:
        values = arrays.flatten_lists(batch).astype(float)
        return pa.array(tree.leaves_of(values.reshape(-1, dimensions)))

    vectors = _deduplicate_vectors(_filter_valid_vectors(embeddings, dimensions))
    assigned = materialize(
        vectors.withColumn("leaf", assign_leaf("embedding")), "vectors"
    )
    sizes = np.zeros(len(tree), np.int64)
    leaf_counts = assigned.groupBy("leaf").count().toArrow()
    sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    offsets = arrays.sizes_to_offsets(sizes)
    n_rows = max(offsets[-1].item(), 1)
    layout = IndexLayout(
        tree, offsets, math.ceil(n_rows / math.ceil(n_rows / shard_rows))
    )

    start, end = (F.lit(offsets)[F.col("leaf") + i] for i in (0, 1))
    position = start + F.pmod(F.xxhash64("vec_id"), end - start)
    shard = F.call_function("div", position, F.lit(layout.shard_rows))
    return VectorIndex(assigned.withColumn("shard", shard), layout)


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    sample_queries: int = QUERIES_PER_BATCH,
) -> Calibration:
    """Increase the probe count until mean recall minus two standard errors reaches the target.

    Recall is measured on at most `sample_queries` queries against an exact search of all rows.
    """
    layout = index.layout
    dimensions = index.dimensions
    sample = _sample_vectors(queries, dimensions, sample_queries)
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _matrix(sample, dimensions)

    def find_exact_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = _TopKAccumulator(query_ids, query_vectors, batch, k)
            top_k.compare(np.arange(len(query_vectors)), slice(0, batch.num_rows))
            yield top_k.rows("leaf")

    candidates = index.vectors.mapInArrow(
        find_exact_candidates, f"{_CANDIDATES_SCHEMA}, leaf int"
    )
    ground_truth = (
        _select_top_k(candidates, k).groupBy("query_id").agg(F.collect_list("leaf"))
    )
    true_leaves = dict(ground_truth.collect())
    probes_needed = []
    for query_id, vector in zip(query_ids.tolist(), query_vectors):
        if query_id in true_leaves:
            probe_rank = {
                leaf: rank for rank, leaf in enumerate(layout.tree.best_bins(vector), 1)
            }
            probes_needed.append(
                np.array([probe_rank[leaf] for leaf in true_leaves[query_id]])
            )

    n_probes = 1
    while True:
        recalls = np.array(
            [(needed <= n_probes).mean() for needed in probes_needed] or [1.0]
        )
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            target_recall, 1
        ):
            return Calibration(n_probes, recalls.mean().item())
        n_probes = math.ceil(n_probes * PROBE_GROWTH_FACTOR)


def search(index: VectorIndex, queries: DataFrame, k: int, leaves: int) -> DataFrame:
    """Find each query's top `k` vectors in its first `leaves` leaves, excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score` (the double-precision inner product).
    Ties go to the smaller `vec_id`. More leaves are probed if the first ones hold too few vectors.
    Queries whose dimension differs from the index return no rows.
    """
    route_fn = partial(_route_queries, layout=index.layout, leaves=leaves, rows=k + 1)
    valid_queries = _deduplicate_vectors(
        _filter_valid_vectors(queries, index.dimensions)
    )
    # Queries are small but compute-heavy, so their partitions must not be coalesced by size.
    repartitioned = valid_queries.repartition(
        get_shuffle_partitions(queries.sparkSession), F.xxhash64("vec_id")
    )
    schema = f"shard bigint, leaves array<int>, {valid_queries.schema.toDDL()}"
    routes = materialize(repartitioned.mapInArrow(route_fn, schema), "routes")
    task_counts = routes.groupBy("shard").agg(
        F.ceil(F.count("*") / QUERIES_PER_TASK).alias("n_tasks")
    )
    task_counts = materialize(task_counts, "shard-demand")

    def group_by_task(rows: DataFrame, task: Column) -> GroupedData:
        joined = lookup_join(
            rows, task_counts, ["shard"], spread_by=["vec_id"], how="inner"
        )
        return joined.select(*rows.columns, task.alias("task")).groupBy("shard", "task")

    candidates = apply_cogrouped(
        group_by_task(
            index.vectors, F.explode(F.sequence(F.lit(0), F.col("n_tasks") - 1))
        ),
        group_by_task(routes, F.pmod(F.xxhash64("vec_id"), "n_tasks")),
        partial(_search_shard, k=k, dimensions=index.dimensions),
        _CANDIDATES_SCHEMA,
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _get_distinct_dimensions(embeddings: DataFrame) -> list[int]:
    """Return the sorted distinct dimensions of the valid vectors, or [1] if there are none."""
    lengths = (
        embeddings.filter(_is_valid_vector())
        .agg(F.collect_set(F.size("embedding")))
        .first()[0]
    )
    return sorted(lengths) or [1]


def _filter_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = embeddings.filter(
        _is_valid_vector() & (F.size("embedding") == dimensions)
    )
    return valid_vectors.select(F.col("vec_id").cast("bigint"), "embedding")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample_vectors(embeddings: DataFrame, dimensions: int, rows: int) -> pa.Table:
    """Return a deterministic sample of at most `rows` valid vectors."""
    max_embedding = F.max("embedding").alias("embedding")
    sample = sample_ids(
        _filter_valid_vectors(embeddings, dimensions), "vec_id", rows, max_embedding
    )
    return sample.toArrow().sort_by("vec_id")


def _matrix(vectors: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return (
        arrays.flatten_lists(vectors["embedding"]).astype(float).reshape(-1, dimensions)
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` per query. Spark also applies this limit per task, before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= k)


def _route_queries(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout, leaves: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, listing the leaves to probe in that shard."""
    dimensions = layout.tree.centroids.shape[1]
    chunk_size = max(
        PROBES_PER_BATCH // (leaves + layout.bounds[-1] // layout.shard_rows), 1
    )
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            queries = batch.slice(offset, chunk_size)
            probes = [
                layout.visits(vector, leaves, rows)
                for vector in _matrix(queries, dimensions)
            ]
            query_idx = np.repeat(
                np.arange(len(probes)), [len(probed) for probed in probes]
            )
            leaf = np.concatenate(probes)
            start = layout.bounds[leaf]
            end = layout.bounds[leaf + 1]
            first_shard = start // layout.shard_rows
            n_shards = np.where(
                end > start, (end - 1) // layout.shard_rows - first_shard + 1, 0
            )
            shard = arrays.ranges(first_shard, n_shards)
            grouped_probes = arrays.collect_lists_by_key(
                "stop",
                shard * chunk_size + query_idx.repeat(n_shards),
                leaves=leaf.repeat(n_shards),
            )
            shard, query_idx = np.divmod(grouped_probes["stop"].to_numpy(), chunk_size)
            route = {
                "shard": shard,
                "leaves": grouped_probes["leaves"].combine_chunks(),
            }
            yield pa.record_batch(
                route
                | {name: queries[name].take(query_idx) for name in _VECTOR_COLUMNS}
            )


def _search_shard(
    vectors: pa.Table, routes: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each routed query's top `k` vectors from the leaves it probes in this shard."""
    vectors = vectors.sort_by("leaf")
    vector_leaves = vectors["leaf"].to_numpy()
    results = []
    for offset in range(0, max(routes.num_rows, 1), QUERIES_PER_BATCH):
        queries = routes.slice(offset, QUERIES_PER_BATCH)
        top_k = _TopKAccumulator(
            queries["vec_id"].to_numpy(), _matrix(queries, dimensions), vectors, k
        )
        leaves = arrays.flatten_lists(queries["leaves"])
        query_idx = np.repeat(
            np.arange(queries.num_rows), arrays.list_sizes(queries["leaves"])
        )
        order = np.argsort(leaves)
        for start, end in pairwise(arrays.find_run_offsets(leaves[order])):
            leaf = leaves[order[start]]
            vector_slice = slice(*np.searchsorted(vector_leaves, [leaf, leaf + 1]))
            top_k.compare(query_idx[order[start:end]], vector_slice)
        results.append(top_k.rows())
    return pa.Table.from_batches(results)


class _TopKAccumulator:
    """Accumulates the top `k` of `vectors` for each query in a small batch, one slice at a time."""

    def __init__(
        self,
        query_ids: np.ndarray,
        query_vectors: np.ndarray,
        vectors: pa.Table | pa.RecordBatch,
        k: int,
    ):
        self._query_ids = query_ids
        self._points = query_vectors
        self._vectors = vectors
        self._k = k
        self._ids = vectors["vec_id"].to_numpy()
        self._matrix = _matrix(vectors, query_vectors.shape[1])
        # Each query's running top `k` scores, with the lowest in column 0.
        self._highest = np.full((len(query_vectors), k), np.finfo(float).min)
        self._contenders = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

    def compare(self, query_idx: np.ndarray, vector_slice: slice) -> None:
        """Score a slice of the vectors against the selected queries and update their top `k`."""
        # Unlike a blocked matrix product, this gives equal vectors exactly equal scores.
        scores = np.einsum(
            "qd,vd->qv", self._points[query_idx], self._matrix[vector_slice]
        )
        scores[self._query_ids[query_idx, None] == self._ids[vector_slice]] = -np.inf
        merged = np.hstack([self._highest[query_idx], scores])
        merged.partition(-self._k, axis=1)
        self._highest[query_idx] = merged[:, -self._k :]
        row, col = np.nonzero(scores >= self._highest[query_idx, :1])
        self._contenders.append(
            (query_idx[row], vector_slice.start + col, scores[row, col])
        )

    def rows(self, *carried: str) -> pa.RecordBatch:
        """Return `query_id`, `vec_id`, `score` and the `carried` columns for the top matches."""
        query_idx, vector_idx, scores = map(np.concatenate, zip(*self._contenders))
        candidates = np.flatnonzero(scores >= self._highest[query_idx, 0])
        candidates = candidates[
            np.lexsort(
                (
                    self._ids[vector_idx[candidates]],
                    -scores[candidates],
                    query_idx[candidates],
                )
            )
        ]
        offsets = arrays.find_run_offsets(query_idx[candidates])
        top_k = candidates[
            arrays.ranges(offsets[:-1], np.minimum(np.diff(offsets), self._k))
        ]
        return pa.record_batch(
            {
                "query_id": self._query_ids[query_idx[top_k]],
                "vec_id": self._ids[vector_idx[top_k]],
                "score": scores[top_k],
                **{
                    name: self._vectors[name].to_numpy()[vector_idx[top_k]]
                    for name in carried
                },
            }
        )
