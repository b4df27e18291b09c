"""Rolling sums over a time range around each row, with linear work even for hot keys.

Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Here each range
sum is the difference of two running totals instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.columns import ColumnOrName
from creditloom.operators.sequences import look_back, total
from creditloom.operators.skew import HotKeys, find_hot_keys


class RangeSum(NamedTuple):
    """Sum of column `value` over offsets `first` to `last`, inclusive, from the row's position."""

    value: str
    first: int
    last: int


def range_totals(
    rows: DataFrame, keys: Sequence[str], position: str, ranges: Mapping[str, RangeSum]
) -> DataFrame:
    """Add one sum column per range over rows with the same key. An empty range sums to 0.

    `position` is a non-null integer column, such as a day number or a time in microseconds.
    """

    def add_totals(subset: DataFrame, hot: HotKeys) -> DataFrame:
        return (_range_totals_by_sweep if hot else window_totals)(
            subset, keys, position, ranges
        )

    return find_hot_keys(rows, keys).apart(rows, add_totals)


def window_totals(
    rows: DataFrame,
    keys: Sequence[str],
    position: ColumnOrName,
    ranges: Mapping[str, RangeSum],
) -> DataFrame:
    """Compute `range_totals` for keys known to fit in one task, e.g. with one row per day."""
    window = Window.partitionBy(*keys).orderBy(position)

    def running_total(value_col: str, offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(value_col).over(frame), F.lit(0))

    return rows.withColumns(
        {
            name: running_total(value_col, last) - running_total(value_col, first - 1)
            for name, (value_col, first, last) in ranges.items()
        }
    )


def _range_totals_by_sweep(
    rows: DataFrame, keys: Sequence[str], position: str, ranges: Mapping[str, RangeSum]
) -> DataFrame:
    """Compute `range_totals` as a sweep-line running sum, which can be split across tasks.

    Each row emits a positive delta at the first position whose range includes it, and a negative
    delta after the last. A query event reads the sum at the row's position, after all deltas there.
    """
    signs_by_offset: dict[int, dict[str, int]] = {}
    for name, (_, first, last) in ranges.items():
        signs_by_offset.setdefault(-last, {})[name] = 1
        signs_by_offset.setdefault(1 - first, {})[name] = -1

    def build_event(offset: int, signs: Mapping[str, int], is_query: bool) -> Column:
        return F.struct(
            (F.col(position).cast("bigint") + offset).alias("_at"),
            F.lit(is_query).alias("_reads"),
            F.when(F.lit(is_query), F.struct(*rows.columns)).alias("_row"),
            *[
                (F.col(r.value) * signs.get(name, 0)).alias(name)
                for name, r in ranges.items()
            ],
        )

    deltas = [
        build_event(offset, signs, is_query=False)
        for offset, signs in signs_by_offset.items()
    ]
    events = rows.select(
        *keys,
        F.xxhash64(*rows.columns).alias("_spread"),
        F.inline(F.array(*deltas, build_event(0, {}, is_query=True))),
    )
    with_totals = look_back(
        events,
        keys,
        ["_at", "_reads", "_spread"],
        {name: total(name) for name in ranges},
    )
    return with_totals.filter("_reads").select(
        "_row.*", *[F.coalesce(name, F.lit(0)).alias(name) for name in ranges]
    )
