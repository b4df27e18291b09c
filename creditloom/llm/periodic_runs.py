"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A run is a maximal span of words with minimal period q, meaning that words q positions apart are
equal. Runs are found with a dictionary of basic factors (Karp, Miller and Rosenberg, 1972): for
each length 1, 2, 4, ..., equal factors (word n-grams) get the same id, derived from the ids of
their two halves.

The occurrences of a factor within twice its length form an arithmetic progression whose step is
the minimal period of the span they cover. A run is therefore detected at the first factor length
of at least q, where every factor in it except the last q next occurs exactly q words later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays

# Bytes of text that a task processes per batch.
TEXT_BYTES_PER_BATCH = 2**19

_RESULT_SCHEMA = """struct<
    runs: array<struct<start: bigint, period: bigint, length: bigint>>, collapsed: string>"""


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add the detected `runs` and a `collapsed` text with each run reduced to its first period.

    A run needs at least `min_words` words and `min_repeats` full periods of any size. Each has a
    `start` (0-based word index), `period` and `length`, and runs are sorted by those fields. Runs
    may overlap. A word and its preceding whitespace are removed if the word lies in any run beyond
    that run's first period. All other bytes are preserved.

    Null text is treated as empty, and text without runs is unchanged. Texts are never truncated:
    n words take O(n log n) sorting steps and O(n) memory. Rows are processed independently without
    a shuffle, including duplicates and rows with null ids. Existing output columns are overwritten
    and all others pass through. Empty input returns an empty result.
    """
    if min_repeats < 3:
        raise ValueError(
            "only a run of three periods is sure to hold a factor and its successor"
        )

    @F.arrow_udf(_RESULT_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        batches = arrays.iter_batch_slices(
            pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_BATCH
        )
        return pa.concat_arrays(
            [_search(texts[batch], min_words, min_repeats) for batch in batches]
        )

    # Referencing `text` twice stops Spark from inlining its upstream expression into the UDF call,
    # which it cannot always plan. asNondeterministic() avoids re-evaluation in downstream filters.
    text = F.when(F.col("text").isNull(), "").otherwise(F.col("text"))
    with_runs = documents.withColumn("runs", search.asNondeterministic()(text))
    return with_runs.withColumns(
        {name: F.col("runs")[name] for name in ("runs", "collapsed")}
    )


def find_runs(word_ids: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Return the starts, periods and lengths of runs in `word_ids`, sorted by start and period."""
    run_batches = [np.empty((3, 0), np.int64)]
    for size, positions, steps in _iter_repeated_factors(word_ids):
        is_candidate = (size // 2 < steps) & (steps <= size)
        order = np.argsort(positions[is_candidate])
        positions = positions[is_candidate][order]
        period = steps[is_candidate][order]
        # Group consecutive positions with the same candidate period. This also merges a run's
        # interleaved progressions, so each run is reported once.
        offsets = arrays.find_run_offsets(positions - np.arange(len(positions)), period)
        start = positions[offsets[:-1]]
        period = period[offsets[:-1]]
        length = np.diff(offsets) - 1 + period + size
        is_long_enough = length >= np.maximum(min_words, min_repeats * period)
        run_batches.append(np.array([start, period, length])[:, is_long_enough])
    runs = np.hstack(run_batches)
    return runs[:, np.lexsort((runs[1], runs[0]))]


def _iter_repeated_factors(
    word_ids: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (factor size, positions of recurring factors, distances to their next occurrences).

    A unique factor cannot be part of a longer repeated one, so it is pruned. On ordinary prose the
    loop therefore ends after a few sizes. Only one size is held in memory at a time.
    """
    size = 1
    positions = np.arange(len(word_ids))
    factors = word_ids
    while len(positions):
        order = np.argsort(factors, kind="stable")
        positions = positions[order]
        factors = factors[order]
        has_next = factors[:-1] == factors[1:]
        yield size, positions[:-1][has_next], np.diff(positions)[has_next]

        counts = np.diff(arrays.find_run_offsets(factors))
        factor_ids = np.where(counts > 1, np.arange(len(counts)), -1)
        id_by_position = np.full(len(word_ids), -1)
        id_by_position[positions] = np.repeat(factor_ids, counts)
        positions = np.flatnonzero(
            (id_by_position[:-size] >= 0) & (id_by_position[size:] >= 0)
        )
        factors = (
            id_by_position[positions] * len(factor_ids)
            + id_by_position[positions + size]
        )
        size *= 2


def _search(texts: pa.Array, min_words: int, min_repeats: int) -> pa.StructArray:
    data, offsets = arrays.flatten_bytes(texts)
    word_ids, word_ends = _encode_words(data, offsets)
    start, period, length = find_runs(word_ids, min_words, min_repeats)

    word_offsets = np.searchsorted(word_ends, offsets, "right")
    run_offsets = np.searchsorted(start, word_offsets)
    start_in_text = start - np.repeat(word_offsets[:-1], np.diff(run_offsets))
    fields = {"start": start_in_text, "period": period, "length": length}
    runs = pa.record_batch(fields).to_struct_array()
    collapsed = _remove_byte_ranges(
        data, offsets, word_ends[start + period - 1], word_ends[start + length - 1]
    )
    return pa.StructArray.from_arrays(
        [arrays.to_list_array(runs, run_offsets), collapsed], ["runs", "collapsed"]
    )


def _encode_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's integer id and end byte offset. Ids are never shared between texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    start = boundaries[:-1][is_word]
    end = boundaries[1:][is_word]
    words = arrays.to_binary_array(
        data[in_word], arrays.sizes_to_offsets(end - start)
    ).dictionary_encode()
    text_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets))
    )
    return text_idx * len(words.dictionary) + words.indices.to_numpy(), end


def _remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Return the texts with every byte range [`start`, `end`) removed."""
    order = np.argsort(start)
    gap_start = np.maximum.accumulate(np.concatenate([[0], end[order]]))
    gap_size = np.maximum(np.append(start[order], len(data)) - gap_start, 0)
    # Removed ranges never cross a text boundary, so each text offset lies in a gap between them.
    gap_idx = np.searchsorted(gap_start, offsets, "right") - 1
    new_offsets = (
        arrays.sizes_to_offsets(gap_size)[gap_idx] + offsets - gap_start[gap_idx]
    )
    new_data = np.concatenate(
        [data[first:][:size] for first, size in zip(gap_start, gap_size)]
    )
    return arrays.to_binary_array(new_data, new_offsets).cast(pa.string())
