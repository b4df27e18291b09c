"""Split text into fragments whose suffixes can be sorted independently of all other text.

A window is the first `length` bytes of a suffix. Its anchor is the minimum hash of the shorter
substrings it contains (a minimizer; Roberts et al., 2004). Identical windows have the same anchor.
Adjacent windows usually do too, so they are grouped into one fragment.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from creditloom.llm.arrays import (
    sizes_to_offsets,
    iter_batch_slices,
    ranges,
    find_run_offsets,
)
from creditloom.llm.suffix_sort import KEY_BYTES, build_sort_keys, sort_suffixes

# Anchor length as a fraction of window length. Longer anchors produce fewer spurious matches;
# shorter ones produce fewer fragments.
ANCHOR_SHARE = 0.6

# Windows hashed or sorted per batch, sized so that the arrays fit in the CPU cache.
WINDOWS_PER_BATCH = 2**15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Fragments:
    """A columnar collection of fragments, each a run of consecutive windows from one document.

    `starts` holds each fragment's offset in `data`, and `windows` holds its window count.
    """

    data: np.ndarray
    length: int
    starts: np.ndarray
    windows: np.ndarray
    doc_ids: np.ndarray
    anchors: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, doc_offsets: np.ndarray, doc_ids: np.ndarray, length: int
    ) -> Fragments:
        """Build fragments covering every window of the documents delimited by `doc_offsets`."""
        starts, anchors = _find_anchor_changes(data, length)
        boundaries = np.sort(np.concatenate([starts, doc_offsets]), kind="stable")
        doc_indices = np.searchsorted(doc_offsets[:-1], boundaries[:-1], "right") - 1
        window_counts = (
            np.minimum(boundaries[1:], doc_offsets[doc_indices + 1] - length + 1)
            - boundaries[:-1]
        )
        non_empty = np.flatnonzero(window_counts > 0)
        anchors = anchors[np.searchsorted(starts, boundaries[non_empty], "right") - 1]
        return cls(
            data,
            length,
            boundaries[non_empty],
            window_counts[non_empty],
            doc_ids[doc_indices[non_empty]],
            anchors,
        )

    def __getitem__(self, index: np.ndarray | slice) -> Fragments:
        columns = (self.starts, self.windows, self.doc_ids, self.anchors)
        return Fragments(self.data, self.length, *(column[index] for column in columns))

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes that each fragment spans."""
        return self.windows + (self.length - 1)

    def text(self) -> np.ndarray:
        """Return the concatenated bytes of all fragments."""
        view = memoryview(self.data)
        spans = zip(self.starts.tolist(), (self.starts + self.sizes).tolist())
        return np.frombuffer(
            b"".join([view[start:end] for start, end in spans]), np.uint8
        )

    def by_anchor(self) -> Fragments:
        """Return the fragments stably sorted by anchor."""
        return self[np.argsort(self.anchors, kind="stable")]

    def single_windows(self) -> Fragments:
        """Return one fragment per window, using the hash of the whole window as its anchor."""
        hashes = _hash_windows(self.text(), self.length)
        return replace(
            self,
            starts=ranges(self.starts, self.windows),
            windows=np.ones(self.windows.sum(), np.int64),
            doc_ids=np.repeat(self.doc_ids, self.windows),
            anchors=hashes[ranges(sizes_to_offsets(self.sizes)[:-1], self.windows)],
        )

    def first_holders(self) -> np.ndarray:
        """Return the index of each window's first occurrence, by document id and then by index.

        The fragments must be sorted with `by_anchor`. Identical windows are adjacent in their
        anchor's suffix array, so each run in that array shares one first occurrence.
        """
        fragment_offsets = find_run_offsets(self.anchors)
        window_offsets = sizes_to_offsets(self.windows)[fragment_offsets]
        first_occurrences = np.empty(window_offsets[-1], np.int64)
        for batch_slice in iter_batch_slices(
            np.diff(window_offsets), WINDOWS_PER_BATCH
        ):
            batch = self[
                fragment_offsets[batch_slice.start] : fragment_offsets[batch_slice.stop]
            ]
            suffixes = ranges(sizes_to_offsets(batch.sizes)[:-1], batch.windows)
            bucket_offsets = window_offsets[batch_slice.start : batch_slice.stop + 1]
            order, run_offsets = sort_suffixes(
                batch.text(), suffixes, bucket_offsets - bucket_offsets[0], self.length
            )
            doc_ids = np.repeat(batch.doc_ids, batch.windows)[order]
            window_indices = bucket_offsets[0] + order
            candidates = np.where(
                doc_ids == _min_per_run(doc_ids, run_offsets),
                window_indices,
                len(first_occurrences),
            )
            first_occurrences[window_indices] = _min_per_run(candidates, run_offsets)
        return first_occurrences

    def repeats(
        self, first_occurrences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find runs of windows that also occur in a document with a smaller id.

        Returns each run's fragment index, offset within that fragment and window count.
        """
        fragment_indices = np.repeat(np.arange(len(self.windows)), self.windows)
        doc_ids = self.doc_ids[fragment_indices]
        is_duplicate = doc_ids > doc_ids[first_occurrences]
        run_offsets = find_run_offsets(fragment_indices, is_duplicate)
        runs = np.flatnonzero(is_duplicate[run_offsets[:-1]])
        fragment_indices = fragment_indices[run_offsets[runs]]
        return (
            fragment_indices,
            run_offsets[runs] - sizes_to_offsets(self.windows)[fragment_indices],
            np.diff(run_offsets)[runs],
        )


def _min_per_run(values: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    return np.repeat(
        np.minimum.reduceat(values, run_offsets[:-1]), np.diff(run_offsets)
    )


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets where the anchor changes or a batch starts, and the anchor at each."""
    anchor_length = max(round(length * ANCHOR_SHARE), 1)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
        hashes = _hash_windows(
            data[offset : offset + WINDOWS_PER_BATCH + length - 1], anchor_length
        )
        minimizers = _sliding_minimum(hashes, length - anchor_length + 1)
        changes = find_run_offsets(minimizers)[:-1]
        starts.append(offset + changes)
        anchors.append(_mix_bits(minimizers[changes]))
    return np.concatenate(starts), np.concatenate(anchors)


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` bytes."""
    keys = build_sort_keys(data) >> (8 * max(KEY_BYTES - length, 0))
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    last_offset = max(length - KEY_BYTES, 0)
    for offset in (*range(0, last_offset, KEY_BYTES), last_offset):
        hashes ^= keys[offset : offset + len(hashes)]
        _mix_bits(hashes)
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value, in place."""
    values ^= values >> 32
    values *= _HASH_MULTIPLIER
    return values


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
