"""Changepoint detection that segments a series of daily counts into constant-rate periods."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Total costs within this tolerance are treated as equal.
COST_TOLERANCE = 1e-6

_SEGMENTATION_SCHEMA = "struct<starts: array<int>, cost: double>"


def segment_by_changepoints(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    successes: str,
    trials: str,
    penalty: float = 2.0,
) -> DataFrame:
    """Add a one-based `period_no` to series that have one row per day with at least one trial.

    A period's cost is -2 times the log-likelihood at its own success rate, plus `penalty` times the
    log of the series' total trials. A penalty of 2 is the Schwarz criterion (BIC) for a rate and a
    start. The segmentation minimizes total cost, with ties broken by fewest periods, then earliest
    changepoints.

    Uses optimal partitioning (Jackson et al., 2005), working backward from the last day: the best
    segmentation of each suffix is a first period followed by the best segmentation of the rest.
    Runtime is quadratic in the number of days and independent of the number of trials.
    """
    running_window = Window.partitionBy(*keys).orderBy(date_col)
    running_totals = daily.select(
        *keys,
        F.struct(
            F.sum(trials).over(running_window).alias("trials"),
            F.sum(successes).over(running_window).alias("successes"),
            F.struct(*daily.columns).alias("row"),
        ).alias("_day"),
    )
    days = F.col("_days")

    def period_sum(name: str, start: Column, end: Column) -> Column:
        return days[end - 1][name] - F.coalesce(F.get(days, start - 1)[name], F.lit(0))

    def period_cost(start: Column, end: Column) -> Column:
        num_trials = period_sum("trials", start, end)
        num_successes = period_sum("successes", start, end)
        deviance = 2 * (
            _xlogx(num_trials)
            - _xlogx(num_successes)
            - _xlogx(num_trials - num_successes)
        )
        return deviance + penalty * F.log(F.element_at(days, -1).trials)

    def prepend_best(segmentations: Column, start: Column) -> Column:
        candidates = F.transform(
            segmentations,
            lambda suffix: _segmentation_struct(
                suffix.starts, suffix.cost + period_cost(start, suffix.starts[0])
            ),
        )
        best = F.aggregate(
            candidates,
            _segmentation_struct(F.array(), F.lit(math.inf)),
            _select_best_segmentation,
            lambda suffix: _segmentation_struct(
                F.concat(F.array(start), suffix.starts), suffix.cost
            ),
        )
        return F.concat(F.array(best), segmentations)

    reversed_indices = F.sequence(F.size(days) - 1, F.lit(0), F.lit(-1))
    base_case = F.array(_segmentation_struct(F.array(F.size(days)), F.lit(0.0)))
    starts = F.col("_starts")
    periods = F.transform(
        F.slice(starts, 2, F.size(starts)),
        lambda end, i: F.slice(days, starts[i] + 1, end - starts[i]).row,
    )
    return (
        running_totals.groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_day")).alias("_days"))
        .withColumn(
            "_starts", F.aggregate(reversed_indices, base_case, prepend_best)[0].starts
        )
        .select(F.posexplode(periods).alias("_place", "_rows"))
        .select(F.inline("_rows"), (F.col("_place") + 1).alias("period_no"))
    )


def _xlogx(count: Column) -> Column:
    return count * F.log(F.greatest(count, F.lit(1)))


def _segmentation_struct(starts: Column, cost: Column) -> Column:
    """Build a struct of period start indices (ending with the series length) and total cost."""
    return F.struct(starts.alias("starts"), cost.alias("cost")).cast(
        _SEGMENTATION_SCHEMA
    )


def _select_best_segmentation(best: Column, other: Column) -> Column:
    def tie_break_key(segmentation: Column) -> Column:
        return F.concat(F.array(F.size(segmentation.starts)), segmentation.starts)

    is_tied = F.abs(other.cost - best.cost) <= COST_TOLERANCE
    is_better = F.when(is_tied, tie_break_key(other) < tie_break_key(best)).otherwise(
        other.cost < best.cost
    )
    return F.when(is_better, other).otherwise(best)
