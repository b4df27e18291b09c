"""Compare two large tables using hierarchical checksums over ranges of an integer key.

A range's checksum is derived from its row count and the sums of its row hashes. Sums are
order-independent, count duplicates, and roll up from narrow ranges to wide ones, so each table is
aggregated independently at its source. Errors that offset in a control total do not offset here.
The comparison drills down only into mismatched ranges, and fetches individual rows only from the
mismatched leaf ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.joins import lookup_join, semi_join
from creditloom.operators.key_ranges import covering_ranges, in_key_ranges
from creditloom.operators.reconcile import SIDES
from creditloom.operators.rows import diff_rows, union_by_name, union_sources
from creditloom.runtime import materialize

RANGE_KEYS = ["range_width", "range_start"]

# Two 60-bit words from each row's SHA-256 are summed with exact arithmetic.
_HASH_SUM_COLUMNS = ("hash_sum_1", "hash_sum_2")
_WORD_DIGITS = 15

_MAX_KEY = 2**63 - 1


@dataclass(frozen=True)
class RangeTree:
    """A hierarchy of `key` ranges with descending `widths`, each a divisor of the previous one.

    A range starts at a multiple of its width. Null keys form a single top-level range that has a
    null start and is never subdivided.
    """

    key: str
    widths: Sequence[int] = (65536, 4096, 256, 16)

    def __post_init__(self) -> None:
        widths_in_bounds = bool(self.widths) and all(
            0 < width < 2**31 for width in self.widths
        )
        if not widths_in_bounds or any(
            a <= b or a % b for a, b in pairwise(self.widths)
        ):
            raise ValueError(
                f"{self.widths} must be 32-bit widths that divide the one before"
            )

    def checksums(self, rows: DataFrame) -> DataFrame:
        """Compute the row count (`entries`), hash sums and `checksum` of every non-empty range.

        All columns are hashed in order. Values are length-prefixed, so null is distinct from every
        string and column boundaries are unambiguous. The hash uses plain SQL on values cast to
        strings, so a database can reproduce it.
        """
        string_cols = [F.col(name).cast("string") for name in rows.columns]
        prefixed_cols = [
            F.concat(F.length(col).cast("string"), F.lit(":"), col)
            for col in string_cols
        ]
        digest = F.sha2(
            F.concat(*[F.coalesce(col, F.lit("-")) for col in prefixed_cols]), 256
        )
        hash_words = [
            F.conv(F.substring("digest", 1 + i * _WORD_DIGITS, _WORD_DIGITS), 16, 10)
            .cast("decimal(28,0)")
            .alias(name)
            for i, name in enumerate(_HASH_SUM_COLUMNS)
        ]
        agg_exprs = _checksum_aggregates()
        leaf_ranges = (
            rows.select(self._narrowest_range(), digest.alias("digest"))
            .select("range.*", F.lit(1).alias("entries"), *hash_words)
            .groupBy(*RANGE_KEYS)
            .agg(*agg_exprs)
        )
        leaf_ranges = materialize(leaf_ranges, "narrowest-ranges")
        parent_ranges = (
            leaf_ranges.filter(F.col("range_start").isNotNull())
            .transform(self._in_each_range, "range_start", self.widths[:-1])
            .groupBy(*RANGE_KEYS)
            .agg(*agg_exprs)
        )
        return union_by_name([parent_ranges, leaf_ranges]).withColumn(
            "checksum", _checksum("entries", *_HASH_SUM_COLUMNS)
        )

    def add_up(self, checksums: DataFrame) -> DataFrame:
        """Merge the unioned `checksums` of a table's partitions into those of the whole table."""
        totals = checksums.groupBy(*RANGE_KEYS).agg(*_checksum_aggregates())
        return totals.withColumn("checksum", _checksum("entries", *_HASH_SUM_COLUMNS))

    def compare(
        self, left_checksums: DataFrame, right_checksums: DataFrame
    ) -> DataFrame:
        """Compare two materialized `checksums` results from the top level down.

        Return all top-level ranges and the children of mismatched ranges, each with `_rows` and
        `_checksum` columns for both sides and an `agrees` flag.
        """
        combined = union_sources(
            dict(zip(SIDES, (left_checksums, right_checksums))), "side"
        )
        empty_checksum = _checksum(*[F.lit(0)] * (1 + len(_HASH_SUM_COLUMNS)))

        def get_side_value(side: str, name: str, default: Column) -> Column:
            return F.coalesce(
                F.max(F.when(F.col("side") == side, F.col(name))), default
            )

        agg_exprs = [
            get_side_value(side, "entries", F.lit(0)).alias(f"{side}_rows")
            for side in SIDES
        ]
        agg_exprs += [
            get_side_value(side, "checksum", empty_checksum).alias(f"{side}_checksum")
            for side in SIDES
        ]
        checksums_match = F.col("left_checksum") == F.col("right_checksum")
        levels = []
        for parent_width, width in pairwise([None, *self.widths]):
            ranges = combined.filter(F.col("range_width") == width)
            if parent_width:
                mismatched_parents = (
                    levels[-1].filter("NOT agrees").select("range_start").toDF("parent")
                )
                ranges = ranges.withColumn(
                    "parent", _range_start("range_start", F.lit(parent_width))
                )
                ranges = semi_join(ranges, mismatched_parents)
            compared = (
                ranges.groupBy(*RANGE_KEYS)
                .agg(*agg_exprs)
                .withColumn("agrees", checksums_match)
            )
            levels.append(materialize(compared, "compared-ranges"))
        return union_by_name(levels)

    def differing_rows(
        self, left: DataFrame, right: DataFrame, compared: DataFrame
    ) -> DataFrame:
        """Run `diff_rows` on only the mismatched leaf ranges found by `compare`."""
        is_leaf = (F.col("range_width") == self.widths[-1]) | F.col(
            "range_start"
        ).isNull()
        mismatched = compared.filter(is_leaf & ~F.col("agrees")).select(
            F.struct(*RANGE_KEYS)
        )
        mismatched = materialize(mismatched.toDF("_range"), "disputed-ranges")
        start_ranges = covering_ranges(mismatched.select("_range.*"), "range_start")
        key_ranges = [
            (first, min(last + self.widths[-1] - 1, _MAX_KEY))
            for first, last in start_ranges
        ]
        pruning_predicate = in_key_ranges(self.key, key_ranges)
        if not mismatched.filter(F.col("_range.range_start").isNull()).isEmpty():
            pruning_predicate |= F.col(self.key).isNull()

        def filter_to_mismatched_ranges(rows: DataFrame) -> DataFrame:
            pruned = rows.filter(pruning_predicate).withColumn(
                "_range", self._narrowest_range()
            )
            return lookup_join(pruned, mismatched, ["_range"], how="inner").drop(
                "_range"
            )

        return diff_rows(
            filter_to_mismatched_ranges(left), filter_to_mismatched_ranges(right)
        )

    def with_differences(
        self, compared: DataFrame, differences: DataFrame
    ) -> DataFrame:
        """Add a `differing_rows` count, including duplicates, to each compared range."""
        counts = (
            self._in_each_range(
                differences.select(self.key, "surplus"), self.key, self.widths
            )
            .groupBy(F.struct(*RANGE_KEYS).alias("range"))
            .agg(F.sum("surplus").alias("differing_rows"))
        )
        with_counts = compared.withColumn("range", F.struct(*RANGE_KEYS)).join(
            counts, "range", "left"
        )
        return with_counts.drop("range").fillna(0, "differing_rows")

    def _narrowest_range(self) -> Column:
        width = F.when(F.col(self.key).isNull(), self.widths[0]).otherwise(
            self.widths[-1]
        )
        start = _range_start(self.key, width)
        return F.struct(width.alias("range_width"), start.alias("range_start")).alias(
            "range"
        )

    def _in_each_range(
        self, rows: DataFrame, key: str, widths: Sequence[int]
    ) -> DataFrame:
        width_expr = F.explode(F.lit(list(widths)).cast("array<int>"))
        exploded = rows.withColumn("range_width", width_expr)
        return exploded.withColumn(
            "range_start", _range_start(key, F.col("range_width"))
        )


def _checksum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("entries", *_HASH_SUM_COLUMNS)]


def _range_start(key: str, width: Column) -> Column:
    return (F.col(key) - F.pmod(key, width)).cast("bigint")


def _checksum(*cols: Column | str) -> Column:
    return F.sha2(F.concat_ws(":", *cols), 256)
