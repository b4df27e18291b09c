"""Deduplicate multi-line passages across a corpus using content-defined chunking.

The rolling hashes of sliding line windows are counted across the corpus, and windows with the same
hash are compared byte for byte. Each text is split where a run of duplicate windows starts and
ends, so chunk boundaries depend only on the passage, regardless of its length or surrounding lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.corpus import WORD_PATTERN, to_keyed_rows, let, null_to_empty


def remove_repeated_chunks(documents: DataFrame, *, min_lines: int = 2) -> DataFrame:
    """Remove duplicate passages of at least `min_lines` non-blank lines.

    The first occurrence, by `doc_id` and position, is kept. Returns each row with deduplicated
    `text`, updated `n_chars`, `n_lines_removed` and `n_chunks_removed`, where a chunk is a
    contiguous run of removed lines. Existing columns with those names are replaced and all others
    pass through. Passages must match byte for byte. Duplicate windows are aggregated map-side, so a
    footer that appears on most pages does not cause skew.

    Blank lines inside a passage are part of it; surrounding blank lines are kept. A text with all
    lines removed becomes empty, and a null text stays null. Duplicate rows count as one document
    and get the same result. Null ids sort last. Each text is processed as a single row regardless
    of length, and every line is compared. Empty input returns an empty DataFrame.
    """
    if min_lines < 2:
        raise ValueError("needs min_lines >= 2")
    rows = to_keyed_rows(documents)
    first_location = F.min(F.struct("key", "position")).alias("place")

    hashes = _with_windows(F.col("row.text"), min_lines, _LineWindows.hashes)
    unique_windows = (
        rows.select("key", F.posexplode(hashes).alias("position", "hash"))
        .groupBy("hash")
        .agg(first_location, F.count("*").alias("copies"))
        .filter(F.col("copies") == 1)
    )
    rows = _with_positions(rows, unique_windows, "unique")

    # Binding the whole struct prevents column pruning, so both passes below reuse one shuffle.
    text = let(F.col("row"), lambda row: row["text"])
    candidates = _with_windows(
        text, min_lines, lambda windows: windows.other_than(F.col("unique"))
    )
    first_occurrences = (
        rows.select("key", F.inline(candidates)).groupBy("passage").agg(first_location)
    )
    rows = _with_positions(rows, first_occurrences, "firsts")

    dedup_result = _with_windows(
        text, min_lines, lambda windows: windows.cut(F.col("unique"), F.col("firsts"))
    )
    deduplicated_text = F.when(text.isNotNull(), F.col("left"))
    updated_columns = {
        "text": deduplicated_text,
        "n_chars": F.length(deduplicated_text).cast("bigint"),
        "n_lines_removed": F.col("n_lines").cast("bigint"),
        "n_chunks_removed": F.col("n_chunks").cast("bigint"),
    }
    columns = {name: F.col("row")[name] for name in documents.columns} | updated_columns
    return rows.select("row", F.inline(F.array(dedup_result))).select(
        *[column.alias(name) for name, column in columns.items()]
    )


def _with_positions(rows: DataFrame, locations: DataFrame, name: str) -> DataFrame:
    """Add an array column `name` with each keyed row's window positions from `locations`."""
    positions = locations.groupBy(F.col("place.key").alias("key")).agg(
        F.collect_list("place.position").alias(name)
    )
    return rows.join(positions, "key", "left").withColumn(
        name, F.coalesce(name, F.array())
    )


def _with_windows(
    text: Column, size: int, body: Callable[[_LineWindows], Column]
) -> Column:
    """Apply `body` to the text's line windows, splitting the text only once per row."""

    def apply_to_lines(lines: Column) -> Column:
        non_blank = F.filter(_indexes(lines), lambda n: lines[n].rlike(WORD_PATTERN))
        return let(non_blank, lambda indices: body(_LineWindows(lines, indices, size)))

    return let(F.split(null_to_empty(text), "\n"), apply_to_lines)


@dataclass(frozen=True)
class _LineWindows:
    """Sliding windows of `size` non-blank lines, including any blank lines between them.

    `filled` holds the indices of the non-blank `lines`. A window's position indexes into `filled`.
    """

    lines: Column
    filled: Column
    size: int

    def hashes(self) -> Column:
        """Compute a cyclic polynomial hash for each window.

        Each non-blank line's hash is rotated by its offset from the end of the window.
        """

        def compute_rolling_hashes(line_hashes: Column) -> Column:
            def hash_window(position: Column) -> Column:
                last_index = position + self.size - 1
                rotated = (
                    _rotate(line_hashes[last_index - offset], offset)
                    for offset in range(self.size)
                )
                return reduce(lambda a, b: a.bitwiseXOR(b), rotated)

            return F.transform(self._positions(), hash_window)

        return let(
            F.transform(self.filled, lambda n: F.xxhash64(self.lines[n])),
            compute_rolling_hashes,
        )

    def other_than(self, positions: Column) -> Column:
        """Return the `position` and `passage` of each window not listed in `positions`."""
        return F.transform(
            F.array_except(self._positions(), positions),
            lambda position: F.struct(
                position.alias("position"), self._passage(position).alias("passage")
            ),
        )

    def cut(self, unique_positions: Column, first_positions: Column) -> Column:
        """Remove duplicate windows from the text.

        Returns a struct with the remaining text (`left`) and the `n_lines` and `n_chunks` removed.
        A window is not a duplicate if it is in `unique_positions`, is a first occurrence listed in
        `first_positions`, or overlaps its own first occurrence, as in a run of identical lines.
        """

        def find_overlapping_matches(first_position: Column) -> Column:
            overlapping = F.sequence(
                first_position,
                F.least(first_position + self.size - 1, self._last_position()),
            )
            return F.filter(
                overlapping,
                lambda position: self._passage(position)
                == self._passage(first_position),
            )

        def remove_lines(line_numbers: Column) -> Column:
            chunk_starts = F.array_except(
                line_numbers, F.transform(line_numbers, lambda n: n + 1)
            )
            return F.struct(
                self._text_of(F.array_except(_indexes(self.lines), line_numbers)).alias(
                    "left"
                ),
                F.size(line_numbers).alias("n_lines"),
                F.size(chunk_starts).alias("n_chunks"),
            )

        original_positions = F.concat(
            unique_positions,
            F.flatten(F.transform(first_positions, find_overlapping_matches)),
        )
        duplicate_positions = F.array_except(self._positions(), original_positions)
        return let(
            F.array_distinct(
                F.flatten(F.transform(duplicate_positions, self._line_numbers))
            ),
            remove_lines,
        )

    def _last_position(self) -> Column:
        return F.size(self.filled) - self.size

    def _positions(self) -> Column:
        return F.filter(
            _indexes(self.filled), lambda position: position <= self._last_position()
        )

    def _line_numbers(self, position: Column) -> Column:
        return F.sequence(self.filled[position], self.filled[position + self.size - 1])

    def _passage(self, position: Column) -> Column:
        return self._text_of(self._line_numbers(position))

    def _text_of(self, line_numbers: Column) -> Column:
        return F.concat_ws("\n", F.transform(line_numbers, lambda n: self.lines[n]))


def _indexes(values: Column) -> Column:
    return F.transform(values, lambda _, index: index)


def _rotate(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
