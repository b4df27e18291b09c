"""Online detection of a sustained increase in a daily rate using CUSUM (Page, 1954).

Offline segmentation analyses a complete series, so its change points shift as days are added. CUSUM
uses only the data up to each day, so past results never change. Each day adds the log-likelihood
ratio of its counts under increased odds versus baseline odds, and the sum resets whenever it falls
to zero. This recursion equals a running sum minus its running minimum, so it can be computed with
window functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import mark_ratio
from creditloom.operators.calendar import day_range_window

# Sum log-likelihood ratios as integer millionths so that a reset to zero is exact.
_FIXED_POINT_SCALE = 1_000_000


def detect_rate_increase(
    daily_counts: DataFrame,
    group_cols: Sequence[str],
    day: str,
    successes: str,
    trials: str,
    odds_ratio: float = 2.0,
    days_per_false_alarm: float = 365.0,
    baseline_days: int = 56,
) -> DataFrame:
    """Add the baseline rate (`usual_share`), CUSUM statistic (`evidence`) and `alarm` flag per day.

    The baseline rate covers the preceding `baseline_days`, smoothed with half a success and half a
    failure. A day with no baseline data contributes nothing. `rising_since` is the first day of the
    current run of positive evidence, which is the most likely start of the increase. If the
    baseline is the true rate, the mean time to a false alarm is at least `days_per_false_alarm`; a
    short baseline makes false alarms more frequent.

    `daily_counts` has one row per series and day, so the number of days bounds each partition.
    """
    if odds_ratio <= 1 or days_per_false_alarm <= 1:
        raise ValueError("odds_ratio and days_per_false_alarm must be above 1")
    baseline_window = day_range_window(group_cols, day, -baseline_days, -1)
    cumulative_window = day_range_window(group_cols, day, Window.unboundedPreceding, 0)
    baseline_rate = (F.sum(successes).over(baseline_window) + 0.5) / (
        F.sum(trials).over(baseline_window) + 1
    )
    trial_penalty = F.log1p((odds_ratio - 1) * F.col("usual_share"))
    increment = F.floor(
        _FIXED_POINT_SCALE
        * (F.col(successes) * math.log(odds_ratio) - F.col(trials) * trial_penalty)
    )
    running_min = F.least(F.min("_sum").over(cumulative_window), F.lit(0))
    evidence = F.col("evidence")
    run_window = Window.partitionBy(*group_cols, "_restarts")
    run_start = F.min(F.when(evidence > 0, F.col(day))).over(run_window)
    return (
        daily_counts.select("*", mark_ratio(baseline_rate, "usual_share"))
        .withColumn("_sum", F.sum(F.zeroifnull(increment)).over(cumulative_window))
        .withColumn("evidence", (F.col("_sum") - running_min) / _FIXED_POINT_SCALE)
        .withColumn("_restarts", F.count_if(evidence == 0).over(cumulative_window))
        .withColumn("rising_since", F.when(evidence > 0, run_start))
        .withColumn("alarm", evidence > math.log(days_per_false_alarm))
        .drop("_sum", "_restarts")
    )
