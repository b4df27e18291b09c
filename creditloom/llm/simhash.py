"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and deletion variants.

If two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, at least one
segment differs by at most one bit. Fingerprints that share a segment value are grouped into tiles
of bounded size. Each distinct segment value is indexed once per bit, with that bit as a wildcard,
and an equi-join on these variants finds the values that are one bit apart. Tiles whose segment
values are equal or one bit apart are then compared pairwise.

To handle skew, fingerprints are deduplicated first, hot segment values are split into many tiles
across tasks, and each task emits only a spanning forest of its edges. Connectivity is preserved.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import (
    document_key,
    to_keyed_rows,
    deduplicate_by_keys,
    encode_utf8,
)
from creditloom.operators.graphs import connected_components
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import union_by_name
from creditloom.runtime import materialize

BITS = 64
SEED = 42

# Segment values with at most this many fingerprints store them inline and are verified in the join.
INLINE_FINGERPRINTS = 8

# Batch sizes within a task.
SHINGLES_PER_BATCH = 2**15
PAIRS_AT_ONCE = 2**17
LINKS_AT_ONCE = 2**18


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of `text` as a bigint.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. A shingle is
    `shingle_words` consecutive words, with ASCII letters lowercased. A shorter text forms a single
    shingle. Null or blank text hashes to 0.
    """

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
        bit_votes = np.zeros(BITS, np.int64)
        for batch in batched(hashes, SHINGLES_PER_BATCH):
            bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8)).reshape(
                -1, BITS
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                batch
            )
        return np.packbits(bit_votes > 0).view("<i8").item()

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([hash_text(text.as_py()) for text in texts], pa.int64())

    return simhash(encode_utf8(text))


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 256
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full similarity graph.

    Two `fingerprint` values are adjacent if their Hamming distance is at most `max_distance`.
    `tile_size` is the approximate maximum number of values per tile; it does not affect
    connectivity.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    segments = max_distance // 2 + 1
    tiles = materialize(
        _build_tiles(fingerprints.select("fingerprint"), segments, tile_size), "tiles"
    )

    def join_tiles(df: DataFrame, side: str, first_tile: Column) -> DataFrame:
        """Replace `side` with its tiles' members, one row per tile, starting at `first_tile`."""
        tile_ids = F.explode(F.sequence(first_tile, F.col(side).n_tiles - 1)).alias(
            "tile"
        )
        exploded = df.select(
            "a", "b", f"{side}.segment", f"{side}.value", tile_ids
        ).drop(side)
        tile_members = tiles.select(
            "segment", "value", "tile", F.col("members").alias(side)
        )
        return _shuffle_join(exploded, tile_members, ["segment", "value", "tile"])

    # For equal segment values, skip symmetric pairs: compare a tile only to itself and later tiles.
    first_b_tile = F.when(F.col("value") == F.col("b.value"), F.col("tile")).otherwise(
        0
    )
    segment_pairs = _find_candidate_segment_pairs(tiles, segments, max_distance)
    tile_pairs = join_tiles(
        join_tiles(segment_pairs, "a", F.lit(0)), "b", first_b_tile
    ).select("a", "b")
    return tile_pairs.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "a bigint, b bigint"
    )


def _shuffle_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Force a sort-merge join. Broadcasting is unsafe: Spark's size estimates ignore `explode`."""
    return left.hint("merge").join(right, keys)


def _find_candidate_segment_pairs(
    tiles: DataFrame, segments: int, max_distance: int
) -> DataFrame:
    """Find segment value pairs (`a`, `b`) that are at most one bit apart and may yield an edge.

    Each variant corresponds to only two values, so the join is at most one-to-one.
    """
    is_inline = (F.col("n_tiles") == 1) & (F.size("members") <= INLINE_FINGERPRINTS)
    non_inline = (
        tiles.filter(~is_inline).select("segment", "value", "n_tiles").distinct()
    )
    segment_values = union_by_name([tiles.filter(is_inline), non_inline])

    def to_segment_struct(side: str) -> Column:
        return F.struct("segment", "value", "n_tiles", "members").alias(side)

    def explode_variants(side: str, bit_value: int) -> DataFrame:
        """Emit one wildcard variant for each position where the segment's bit is `bit_value`."""
        positions = F.sequence(F.col("segment"), F.lit(BITS - 1), F.lit(segments))
        wildcard = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))
        return (
            segment_values.withColumn("bit", F.explode(positions))
            .filter(F.getbit("value", "bit") == bit_value)
            .select(
                "bit",
                F.col("value").bitwiseOR(wildcard).alias("variant"),
                to_segment_struct(side),
            )
        )

    def is_near_duplicate(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b)).between(1, max_distance)

    has_edge = F.exists(
        "a.members", lambda a: F.exists("b.members", lambda b: is_near_duplicate(a, b))
    )
    return (
        _shuffle_join(
            explode_variants("a", 0), explode_variants("b", 1), ["bit", "variant"]
        )
        .select("a", "b")
        .union(segment_values.select(to_segment_struct("a"), to_segment_struct("b")))
        .filter(F.coalesce(has_edge, F.lit(True)))
    )


def _build_tiles(fingerprints: DataFrame, segments: int, tile_size: int) -> DataFrame:
    """Group each segment value's distinct fingerprints into `n_tiles` tiles of `members`.

    Segment `s` consists of the bits `s`, `s + segments`, `s + 2 * segments` and so on.
    """
    masks = [
        sum(1 << bit for bit in range(segment, BITS, segments))
        for segment in range(segments)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    segment_values = F.array(
        *[F.col("fingerprint").bitwiseAND(mask) for mask in signed_masks]
    )
    keys = ["segment", "value"]
    segmented = materialize(fingerprints.distinct(), "fingerprints").select(
        "fingerprint", F.posexplode(segment_values).alias(*keys)
    )
    tile_counts = segmented.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    hot_segments = materialize(
        tile_counts.filter(F.col("n_tiles") > 1), "crowded-segments"
    )
    return (
        lookup_join(segmented, hot_segments, keys, spread_by=["fingerprint"])
        .fillna(1, "n_tiles")
        .groupBy(
            *keys, "n_tiles", F.pmod(F.xxhash64("fingerprint"), "n_tiles").alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of a task's verified edges, flushing early if it grows too large."""
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for edges in _iter_edges(batches, max_distance):
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered > 2 * LINKS_AT_ONCE:
            forest = _build_spanning_forest(np.hstack(buffer))
            if forest.shape[1] > LINKS_AT_ONCE:
                yield pa.record_batch(list(forest), ["a", "b"])
                forest = forest[:, :0]
            buffer, n_buffered = [forest], forest.shape[1]
    yield pa.record_batch(list(_build_spanning_forest(np.hstack(buffer))), ["a", "b"])


def _iter_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each row's two tiles pairwise and yield the edges as (2, n) fingerprint arrays."""
    for batch in batches:
        pair_counts = arrays.list_sizes(batch["a"]) * arrays.list_sizes(batch["b"])
        for batch_slice in arrays.iter_batch_slices(pair_counts, PAIRS_AT_ONCE):
            left = batch["a"][batch_slice]
            right = batch["b"][batch_slice]
            left_sizes = arrays.list_sizes(left)
            right_sizes = arrays.list_sizes(right)
            candidate_counts = np.repeat(right_sizes, left_sizes)
            candidate_starts = np.repeat(
                arrays.sizes_to_offsets(right_sizes)[:-1], left_sizes
            )
            a = np.repeat(arrays.flatten_lists(left), candidate_counts)
            b = arrays.flatten_lists(right)[
                arrays.ranges(candidate_starts, candidate_counts)
            ]
            is_edge = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield np.stack([a[is_edge], b[is_edge]])


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, (a, b) = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `group` (a representative fingerprint)."""
    fingerprints = documents.select(
        document_key().alias("key"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "simhashes")
    components = connected_components(
        build_similarity_edges(fingerprints, max_distance)
    )
    groups = materialize(components.toDF("fingerprint", "group"), "simhash-groups")
    return lookup_join(
        fingerprints, groups, ["fingerprint"], spread_by=["key"]
    ).withColumn("group", F.coalesce("group", "fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. A row with a null id is grouped but never supplies the `component_id`. Each text,
    however long, gets one fingerprint over all its shingles, computed map-side. Other columns are
    ignored. Empty input produces empty output.
    """
    grouped = (
        _assign_duplicate_groups(documents, shingle_words, max_distance)
        .select("key.doc_id", "*")
        .drop("key")
    )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(grouped, component_ids, ["group"], spread_by=["doc_id"]).drop(
        "group"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest id in each group from `find_near_duplicate_groups`.

    Ties on id and text are broken by the remaining columns, never by input order.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    min_keys = grouped.groupBy("group").agg(F.min("key").alias("key"))
    deduplicated = deduplicate_by_keys(to_keyed_rows(documents), "key")
    return deduplicated.join(min_keys, "key", "left_semi").select("row.*")
