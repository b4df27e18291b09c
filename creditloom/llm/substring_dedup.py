"""Exact substring deduplication across documents, using partitioned suffix arrays.

The text is shuffled once, into blocks of a few megabytes, and then read in three passes:

1. Collect each block's anchors (see `fragments`) and find those shared by multiple documents.
   A suffix with an unshared anchor cannot match, so it does not need to be shuffled.
2. Shuffle fragments with shared anchors into buckets, where `suffix_sort` sorts their suffixes.
3. Send windows that also occur in an earlier document back to their source block for removal.

Hashes are only used for partitioning. Every removal is based on an exact byte comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import replicate_rows, encode_utf8
from creditloom.llm.fragments import Fragments
from creditloom.llm.tasks import per_group, apply_cogrouped
from creditloom.runtime import get_shuffle_partitions

_ANCHORS_SCHEMA = "bucket int, tags array<int>, loads array<int>, are_shared array<boolean>, block int"
_SHARED_ANCHORS_SCHEMA = (
    "block int, tags array<int>, are_crowded array<boolean>, bucket int"
)
_FRAGMENTS_SCHEMA = """
    bucket int, tags array<smallint>, doc_ids array<bigint>, starts array<int>, windows array<int>,
    text binary, same_as array<int>, block int"""
_REPEATS_SCHEMA = "block int, starts array<int>, windows array<int>, same_as array<int>"
_RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary,
    copies bigint"""

# Estimated per-row overhead in a block, excluding the text.
_BYTES_PER_ROW = 32

# Sentinel `same_as` value for a confirmed duplicate. Any other value is an offset: the reported
# window is a duplicate only if the window starting at that offset is.
_CONFIRMED_DUPLICATE = -1


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = 8 * 2**20,
    crowded_windows: int = 2**18,
) -> DataFrame:
    """Remove substrings of at least `min_length` bytes that also occur under a smaller `doc_id`.

    Text is compared as UTF-8 bytes. Matches never cross document boundaries and are evaluated on
    the original input, before any removal. Returns, per row: `doc_id`, `n_bytes`, the maximal
    `removed` spans (`start`, `end` exclusive) and the `kept` bytes. A span boundary may split a
    multi-byte character.

    `block_bytes` sets how much text a task holds in memory at once. An anchor with about
    `crowded_windows` windows or more is treated as skewed: its windows are deduplicated within each
    block and then distributed across all buckets. Neither setting changes the result.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Null ids sort last. Very long texts are not split, so their
    blocks grow accordingly. Other columns are ignored, and empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    total_bytes, max_duplicate_bytes = _measure_text_bytes(texts)
    # Identical rows hash to the same block. Collapsing them is worth a shuffle if they overflow it.
    if max_duplicate_bytes > block_bytes:
        texts = texts.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    else:
        texts = texts.withColumn("copies", F.lit(1).cast("bigint"))
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    num_blocks = max(math.ceil(total_bytes / block_bytes), num_partitions)
    steps = _DedupSteps(min_length, num_blocks, crowded_windows)

    def group_by(id_column: str, rows: DataFrame) -> GroupedData:
        """Partition ids round-robin and group by id; hashing would triple some tasks' load."""
        return rows.repartitionById(num_partitions, id_column).groupBy(id_column)

    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).cast("int")
    blocks = group_by("block", texts.withColumn("block", block))
    anchors = per_group(blocks, steps.list_anchors, _ANCHORS_SCHEMA)
    shared = per_group(
        group_by("bucket", anchors), steps.find_shared, _SHARED_ANCHORS_SCHEMA
    )
    fragments = apply_cogrouped(
        blocks, group_by("block", shared), steps.deal_out, _FRAGMENTS_SCHEMA
    )
    repeats = per_group(
        group_by("bucket", fragments), steps.find_repeats, _REPEATS_SCHEMA
    )
    results = apply_cogrouped(
        blocks, group_by("block", repeats), steps.cut_out, _RESULT_SCHEMA
    )
    return replicate_rows(results, "copies").drop("copies")


def _measure_text_bytes(texts: DataFrame) -> tuple[int, int]:
    """Estimate the size in bytes of all rows and of the largest group of duplicate rows."""
    groups = texts.groupBy(F.xxhash64("doc_id", "text")).agg(
        F.count("*").alias("rows"),
        F.sum(F.length("text") + _BYTES_PER_ROW).alias("bytes"),
    )
    duplicate_bytes = F.when(F.col("rows") > 1, F.col("bytes"))
    total_bytes, max_duplicate_bytes = groups.agg(
        F.sum("bytes"), F.max(duplicate_bytes)
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


@dataclass(frozen=True)
class _DedupSteps:
    """Per-block and per-bucket deduplication steps, over `width` blocks and `width` buckets.

    Data is shuffled as one row of arrays per block-bucket pair, so each anchor costs a few bytes.
    Within a bucket, an anchor is identified by a short tag. Tag collisions are harmless: the
    colliding anchors are just sorted together.
    """

    length: int
    width: int
    crowded_windows: int

    def list_anchors(self, documents: pa.Table) -> pa.Table:
        """List a block's distinct anchors and their loads, flagging those in multiple documents."""
        fragments = self._fragments(documents)
        fragments = fragments[np.argsort(fragments.anchors)]
        run_starts = arrays.find_run_offsets(fragments.anchors)[:-1]
        ids = fragments.doc_ids
        anchor_stats = arrays.collect_lists_by_key(
            "bucket",
            _unpack_buckets(fragments.anchors[run_starts]),
            tags=fragments.anchors[run_starts].astype(np.int32),
            # Measured in whole window lengths, loads are nearly always 0 and compress very well.
            loads=(
                np.add.reduceat(fragments.windows, run_starts) // self.length
            ).astype(np.int32),
            are_shared=np.minimum.reduceat(ids, run_starts)
            != np.maximum.reduceat(ids, run_starts),
        )
        return _with_group_key(anchor_stats, documents, "block")

    def find_shared(self, anchor_stats: pa.Table) -> pa.Table:
        """Return this bucket's anchors that occur in multiple documents, grouped by block."""
        tags = arrays.flatten_lists(anchor_stats["tags"])
        blocks = np.repeat(
            anchor_stats["block"].to_numpy(), arrays.list_sizes(anchor_stats["tags"])
        )
        _, anchor_idx, block_counts = np.unique(
            tags, return_inverse=True, return_counts=True
        )
        # Loads are rounded down, so add 0.25, the approximate load of a typical fragment.
        windows = (
            np.bincount(anchor_idx, arrays.flatten_lists(anchor_stats["loads"]) + 0.25)
            * self.length
        )
        shared_idx = np.flatnonzero(
            (block_counts[anchor_idx] > 1)
            | arrays.flatten_lists(anchor_stats["are_shared"])
        )
        is_skewed = windows[anchor_idx[shared_idx]] >= self.crowded_windows
        shared_anchors = arrays.collect_lists_by_key(
            "block", blocks[shared_idx], tags=tags[shared_idx], are_crowded=is_skewed
        )
        return _with_group_key(shared_anchors, anchor_stats, "bucket")

    def deal_out(self, documents: pa.Table, shared: pa.Table) -> pa.Table:
        """Select a block's fragments that may match another document and assign them to buckets."""
        buckets = np.repeat(
            shared["bucket"].to_numpy(), arrays.list_sizes(shared["tags"])
        )
        anchors = _pack_anchors(buckets, arrays.flatten_lists(shared["tags"]))
        is_skewed = arrays.flatten_lists(shared["are_crowded"])
        fragments = self._fragments(documents)
        non_skewed = fragments[_is_in(fragments.anchors, anchors[~is_skewed])]
        skewed = fragments[_is_in(fragments.anchors, anchors[is_skewed])].by_anchor()
        tables = [self._parcels(non_skewed)]
        for batch_slice in arrays.iter_batch_slices(
            skewed.windows, self.crowded_windows
        ):
            tables += self._thin_out(skewed[batch_slice], documents["block"][0].as_py())
        return _with_group_key(
            pa.concat_tables(tables, promote_options="default"), documents, "block"
        )

    def find_repeats(self, batches: pa.Table) -> pa.Table:
        """Sort a bucket's suffixes and return runs of windows that occur in an earlier document."""
        passthrough = batches.filter(batches["text"].is_null())
        batches = batches.filter(batches["text"].is_valid())
        starts, windows, doc_ids, tags = (
            arrays.flatten_lists(batches[name])
            for name in ("starts", "windows", "doc_ids", "tags")
        )
        counts = arrays.list_sizes(batches["starts"])
        bounds = arrays.sizes_to_offsets(windows + (self.length - 1))
        sizes = np.diff(bounds[arrays.sizes_to_offsets(counts)]).tolist()
        texts = zip(batches["text"].to_pylist(), sizes)
        data = np.frombuffer(
            b"".join(pa.decompress(*text, "zstd") for text in texts), np.uint8
        )

        order = np.argsort(tags, kind="stable")
        fragments = Fragments(data, self.length, bounds[:-1], windows, doc_ids, tags)[
            order
        ]
        fragment_idx, offsets, run_windows = fragments.repeats(
            fragments.first_holders()
        )
        repeats = arrays.collect_lists_by_key(
            "block",
            np.repeat(batches["block"].to_numpy(), counts)[order[fragment_idx]],
            starts=(starts[order[fragment_idx]] + offsets).astype(np.int32),
            windows=run_windows.astype(np.int32),
            same_as=np.full(len(fragment_idx), _CONFIRMED_DUPLICATE, np.int32),
        )
        return pa.concat_tables(
            [repeats, passthrough.select(repeats.column_names).cast(repeats.schema)]
        )

    def cut_out(self, documents: pa.Table, repeats: pa.Table) -> pa.Table:
        """Merge a block's duplicate windows into spans and remove them from its documents."""
        ids, data, bounds = _flatten_block(documents)
        starts, windows, same_as = (
            arrays.flatten_lists(repeats[name])
            for name in ("starts", "windows", "same_as")
        )
        is_confirmed = same_as == _CONFIRMED_DUPLICATE
        duplicate_idx = np.flatnonzero(
            is_confirmed | _is_in(same_as, starts[is_confirmed])
        )
        duplicate_idx = duplicate_idx[np.argsort(starts[duplicate_idx])]
        starts = starts[duplicate_idx]
        ends = np.maximum.accumulate(
            starts + windows[duplicate_idx] + (self.length - 1)
        )
        doc_idx = np.searchsorted(bounds, starts, "right") - 1
        spans = arrays.find_run_offsets(doc_idx, np.cumsum(starts > np.roll(ends, 1)))
        starts, ends, doc_idx = (
            starts[spans[:-1]],
            ends[spans[1:] - 1],
            doc_idx[spans[:-1]],
        )

        edges = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        span_bounds = np.searchsorted(doc_idx, np.arange(len(bounds)))
        output_bounds = bounds - arrays.sizes_to_offsets(ends - starts)[span_bounds]
        relative_offsets = [
            (edge - bounds[doc_idx]).astype(np.int32) for edge in (starts, ends)
        ]
        removed = pa.StructArray.from_arrays(relative_offsets, ["start", "end"])
        return pa.table(
            {
                "doc_id": ids,
                "n_bytes": np.diff(bounds),
                "removed": arrays.to_list_array(removed, span_bounds),
                "kept": arrays.to_binary_array(data[keep_mask], output_bounds),
                "copies": documents["copies"].take(_block_sort_indices(documents)),
            }
        )

    def _fragments(self, documents: pa.Table) -> Fragments:
        ids, data, bounds = _flatten_block(documents)
        doc_ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        return self._addressed(Fragments.cut(data, bounds, doc_ids, self.length))

    def _addressed(self, fragments: Fragments) -> Fragments:
        """Replace each anchor hash with its packed bucket id and tag."""
        hashes = fragments.anchors
        return replace(
            fragments, anchors=_pack_anchors((hashes >> 32) % self.width, hashes)
        )

    def _thin_out(self, crowded: Fragments, block: int) -> list[pa.Table]:
        """Sort skewed anchors' suffixes map-side and emit one representative per distinct window.

        Every other occurrence is either a confirmed duplicate, or is in the same document as its
        representative and is removed only if the representative is. These occurrences pass through
        a bucket and back to this block, without their text.
        """
        first_idx = crowded.first_holders()
        single_windows = crowded.single_windows()
        fragment_idx, offsets, windows = crowded.repeats(first_idx)
        is_representative = first_idx == np.arange(len(first_idx))
        same_doc_idx = np.flatnonzero(
            ~is_representative
            & (single_windows.doc_ids == single_windows.doc_ids[first_idx])
        )
        column_parts = {
            "starts": (
                crowded.starts[fragment_idx] + offsets,
                single_windows.starts[same_doc_idx],
            ),
            "windows": (windows, single_windows.windows[same_doc_idx]),
            "same_as": (
                np.full(len(fragment_idx), _CONFIRMED_DUPLICATE),
                single_windows.starts[first_idx[same_doc_idx]],
            ),
        }
        columns = {
            name: [np.concatenate(parts).astype(np.int32)]
            for name, parts in column_parts.items()
        }
        passthrough = pa.table({"bucket": np.array([block], np.int32), **columns})
        return [
            passthrough,
            self._parcels(self._addressed(single_windows[is_representative])),
        ]

    def _parcels(self, fragments: Fragments) -> pa.Table:
        """Serialize fragments into one row per bucket, with zstd-compressed text."""
        fragments = fragments.by_anchor()
        buckets = _unpack_buckets(fragments.anchors)
        batches = arrays.collect_lists_by_key(
            "bucket",
            buckets,
            tags=fragments.anchors.astype(np.int16),
            doc_ids=fragments.doc_ids,
            starts=fragments.starts.astype(np.int32),
            windows=fragments.windows.astype(np.int32),
        )
        texts = [
            pa.compress(fragments[start:end].text(), "zstd", asbytes=True)
            for start, end in pairwise(arrays.find_run_offsets(buckets))
        ]
        batches = batches.append_column("text", pa.array(texts, pa.binary()))
        return batches.append_column(
            "same_as", pa.nulls(len(texts), pa.list_(pa.int32()))
        )


def _block_sort_indices(documents: pa.Table) -> pa.Array:
    """Return indices that sort a block's rows deterministically, regardless of input order."""
    return pc.sort_indices(documents, [("doc_id", "ascending"), ("text", "ascending")])


def _flatten_block(
    documents: pa.Table,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return a block's ids, text bytes and document offsets, in `_block_sort_indices` order."""
    documents = documents.take(_block_sort_indices(documents))
    return documents["doc_id"], *arrays.flatten_bytes(documents["text"])


def _pack_anchors(buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
    return (buckets.astype(np.int64) << 32) | tags.astype(np.uint32)


def _unpack_buckets(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> 32).astype(np.int32)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _with_group_key(rows: pa.Table, group: pa.Table, key: str) -> pa.Table:
    """Append the source `group`'s `key` value to `rows` as a constant column."""
    return rows.append_column(key, pa.repeat(group[key][0], rows.num_rows))
