"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort orders suffixes by their first few bytes. It is slow on the long common prefixes
of duplicated text, so each group that is still tied is sorted with a blind trie, which inspects
only the bits where suffixes diverge. Both steps are vectorized across all groups with NumPy.
"""

from __future__ import annotations

import numpy as np

from creditloom.llm.arrays import sizes_to_offsets, ranges, find_run_offsets

KEY_BYTES = 8
SHALLOW_DEPTH = 16


def build_sort_keys(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position into an integer that preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, which must lie within `data`.

    Each slice of `starts` delimited by `bucket_offsets` is sorted independently. Returns the suffix
    array, as indices into `starts`, and the offsets of its runs that are equal up to `depth`.
    """
    keys = build_sort_keys(data)
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % KEY_BYTES)
    order, is_boundary = _multikey_quicksort(
        keys, starts, bucket_offsets, shallow_depth
    )

    group_offsets = np.flatnonzero(is_boundary)
    sizes = np.diff(group_offsets)
    tied_idx = ranges(group_offsets[:-1][sizes > 1], sizes[sizes > 1])
    ranks = _BlindTries(
        keys, starts[order[tied_idx]], sizes[sizes > 1], shallow_depth, depth
    ).ranks()
    rank_order = np.argsort(ranks, kind="stable")
    order[tied_idx] = order[tied_idx[rank_order]]
    is_boundary[tied_idx[find_run_offsets(ranks[rank_order])[:-1]]] = True
    return order, np.flatnonzero(is_boundary)


def _multikey_quicksort(
    keys: np.ndarray, starts: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by the first `depth` bytes and a boundary mask for the tied groups.

    Each group is partitioned three ways around a random pivot. Only the suffixes that equal the
    pivot advance to their next key (Bentley and Sedgewick, 1997).
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[bucket_offsets] = True
    group_start = bucket_offsets[:-1]
    size = np.diff(bucket_offsets)
    prefix_len = np.zeros_like(group_start)
    while len(unsorted := np.flatnonzero((size > 1) & (prefix_len < depth))):
        group_start = group_start[unsorted]
        size = size[unsorted]
        prefix_len = prefix_len[unsorted]
        suffixes = order[ranges(group_start, size)]
        key = keys[starts[suffixes] + np.repeat(prefix_len, size)]
        offsets = sizes_to_offsets(size)
        pivot = np.repeat(
            key[offsets[:-1] + (rng.random(len(size)) * size).astype(int)], size
        )
        partitions = []
        for mask, advance in (
            (key < pivot, 0),
            (key == pivot, KEY_BYTES),
            (key > pivot, 0),
        ):
            count = np.diff(sizes_to_offsets(mask)[offsets])
            order[ranges(group_start, count)] = suffixes[np.flatnonzero(mask)]
            partitions.append((group_start, count, prefix_len + advance))
            group_start = group_start + count
        group_start, size, prefix_len = map(np.concatenate, zip(*partitions))
        is_boundary[group_start] = True
    return order, is_boundary


class _BlindTries:
    """One binary blind trie for each group of suffixes that share their first `prefix_len` bytes.

    A node stores only the index of the bit at which its two subtrees differ. `links` holds all
    roots followed by each node's two children. Each entry is a node index, or `~suffix` for a leaf.
    """

    def __init__(
        self,
        keys: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        prefix_len: int,
        depth: int,
    ):
        self.keys = keys
        self.starts = starts
        self.known = prefix_len
        self.depth = depth
        self.roots = len(sizes)
        self.root_of = np.repeat(np.arange(self.roots), sizes)
        self.leaf_of = np.arange(len(starts))
        self.bits = np.empty(0, np.int64)
        initial_leaves = sizes_to_offsets(sizes)[:-1]
        self.links = ~initial_leaves
        pending = np.delete(self.leaf_of, initial_leaves)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank in a left-to-right traversal; equal suffixes share a rank."""
        traversal = self.links[: self.roots].copy()
        while len(internal_idx := np.flatnonzero(traversal >= 0)):
            left = self.roots + 2 * traversal[internal_idx]
            traversal[internal_idx] = self.links[left]
            traversal = np.insert(traversal, internal_idx + 1, self.links[left + 1])
        rank = np.empty_like(self.leaf_of)
        rank[~traversal] = np.arange(len(traversal))
        return rank[self.leaf_of]

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Map duplicates to existing leaves, insert one new suffix per edge and return the rest."""
        max_bits = np.full(len(suffixes), 8 * self.depth)
        leaves = ~self.links[self._descend(suffixes, max_bits)]
        diff_bits = self._first_difference(suffixes, leaves)
        is_equal = diff_bits >= max_bits
        self.leaf_of[suffixes[is_equal]] = leaves[is_equal]

        suffixes = suffixes[~is_equal]
        diff_bits = diff_bits[~is_equal]
        edges, insert_idx = np.unique(
            self._descend(suffixes, diff_bits), return_index=True
        )
        children = np.stack([~suffixes[insert_idx], self.links[edges]], axis=1)
        is_right_child = self._bit(suffixes[insert_idx], diff_bits[insert_idx]) == 1
        children[is_right_child] = children[is_right_child, ::-1]
        self.links[edges] = len(self.bits) + np.arange(len(edges))
        self.links = np.concatenate([self.links, children.ravel()])
        self.bits = np.concatenate([self.bits, diff_bits[insert_idx]])
        return np.delete(suffixes, insert_idx)

    def _descend(self, suffixes: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Follow each suffix's bits before `stop_bit` and return the index of the link reached."""
        link_idx = self.root_of[suffixes]
        active = np.arange(len(suffixes))
        while len(active := active[self.links[link_idx[active]] >= 0]):
            nodes = self.links[link_idx[active]]
            should_descend = self.bits[nodes] < stop_bit[active]
            active = active[should_descend]
            nodes = nodes[should_descend]
            link_idx[active] = (
                self.roots + 2 * nodes + self._bit(suffixes[active], self.bits[nodes])
            )
        return link_idx

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self.keys[self.starts[suffixes] + bits // 8].view(np.int64)
            >> (63 - bits % 8)
        ) & 1

    def _first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's first differing bit, or at least `8 * depth` if equal to `depth`."""
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        diff_bits = np.full(len(left), 8 * self.depth)
        for offset in reversed(range(self.known, self.depth, KEY_BYTES)):
            key_xor = self.keys[offset:][left_starts] ^ self.keys[offset:][right_starts]
            mismatch_idx = np.flatnonzero(key_xor)
            diff_bits[mismatch_idx] = 8 * offset + _count_leading_zeros(
                key_xor[mismatch_idx]
            )
        return diff_bits


def _count_leading_zeros(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return 64 - np.bitwise_count(values).astype(np.int64)
