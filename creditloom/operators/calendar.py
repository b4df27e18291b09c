"""Daily time series operators. Windows have one row per day, so the date range bounds them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.columns import ColumnOrName, first_matching_name
from creditloom.functions.dates import month_of
from creditloom.functions.numbers import ratio, safe_ratio

# Gives a false alarm rate of one day in a thousand in each tail.
ALERT_Z_SCORE = 3.09


def day_range_window(
    keys: Sequence[ColumnOrName], date_col: str, start: int, end: int
) -> WindowSpec:
    """Return a per-series window from `start` to `end` calendar days after each row, inclusive."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, end)
    )


def calendar_days_subquery(rows: DataFrame, date_col: ColumnOrName) -> Column:
    """Return a scalar subquery for the array of all dates from the min to the max `date_col`."""
    return rows.agg(F.sequence(F.min(date_col), F.max(date_col))).scalar()


def create_series_keys(
    spark: SparkSession, key_col: str, names: Sequence[str]
) -> DataFrame:
    """Create one row per name, for series that must be reported even with no activity."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(key_col)
    )


def roll_forward(
    movements: DataFrame,
    series: DataFrame,
    report_dates: Column,
    balances: Mapping[str, Column],
) -> DataFrame:
    """Sum movements per series and day, zero-fill missing days, and compute running balances.

    `movements` has the columns of `series`, a `report_date` and numeric columns to sum per day.
    `report_dates` is the array of dates to report. Each balance is the running total of its
    expression over the daily sums. Movements on other dates are not reported, but earlier ones
    still count toward the balances.
    """
    keys = series.columns
    measure_cols = movements.drop("report_date", *keys).columns
    date_spine = series.withColumn("_days", report_dates).select(
        *keys,
        F.explode("_days").alias("report_date"),
        F.lit(True).alias("_is_reported"),
    )
    running_window = day_range_window(keys, "report_date", Window.unboundedPreceding, 0)
    return (
        movements.filter(F.col("report_date").isNotNull())
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("report_date", *keys)
        .agg(
            F.max("_is_reported").alias("_is_reported"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measure_cols],
        )
        .withColumns(
            {
                name: F.sum(delta).over(running_window)
                for name, delta in balances.items()
            }
        )
        .filter("_is_reported")
        .drop("_is_reported")
    )


def explode_count_movements(dates: Mapping[str, Column]) -> Column:
    """Generate movements for `roll_forward` that add 1 to each counter on its date, if any."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    day.alias("report_date"),
                    *[F.lit(int(n == name)).alias(n) for n in dates],
                )
                for name, day in dates.items()
            ]
        )
    )


def add_daily_change(
    daily: DataFrame, keys: Sequence[str], date_col: str, metric_col: str
) -> DataFrame:
    """Add `day_change`, `change_rate` and `month_to_date` to a series with one row per day.

    The change is relative to the previous calendar day, and null if that day has no row.
    """
    data_type = daily.schema[metric_col].dataType
    previous_value = F.max(metric_col).over(day_range_window(keys, date_col, -1, -1))
    mtd_window = day_range_window(
        [*keys, month_of(date_col)], date_col, Window.unboundedPreceding, 0
    )
    change = (F.col(metric_col) - previous_value).cast(data_type)
    return daily.select(
        "*",
        change.alias("day_change"),
        ratio("change_rate", change, previous_value),
        F.sum(metric_col).over(mtd_window).cast(data_type).alias("month_to_date"),
    )


def add_rate_alerts(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    successes: str,
    trials: str,
    baseline_days: int = 28,
    threshold: float = ALERT_Z_SCORE,
) -> DataFrame:
    """Add control chart columns `baseline_rate`, `z_score` and `alert` to a series of daily counts.

    The baseline is the pooled rate over the preceding `baseline_days` calendar days. The z-score
    accounts for volume, so a low-volume day needs a larger deviation to raise a HIGH or LOW alert.
    """
    lookback = day_range_window(keys, date_col, -baseline_days, -1)
    pooled_rate = ratio(
        "baseline_rate", F.sum(successes).over(lookback), F.sum(trials).over(lookback)
    )
    baseline = F.col("baseline_rate")
    z_score = F.col("z_score")
    standard_error = F.sqrt(safe_ratio(baseline * (1 - baseline), trials))
    alert = first_matching_name(
        {"HIGH": z_score > threshold, "LOW": z_score < -threshold}, "NONE"
    )
    return (
        daily.select("*", pooled_rate)
        .withColumn(
            "z_score",
            safe_ratio(safe_ratio(successes, trials) - baseline, standard_error),
        )
        .withColumn("alert", alert)
    )
