"""Daily application volume forecast, used as a baseline for detecting incomplete extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.numbers import safe_ratio
from creditloom.operators.calendar import roll_forward

SERIES_KEYS = ["product", "channel"]

# A day is an outlier (e.g. a holiday or campaign) if its deviation from the rolling median for that
# weekday exceeds both this fraction of the median and this many Poisson standard deviations.
OUTLIER_RELATIVE_THRESHOLD = 0.35
OUTLIER_DEVIATION_THRESHOLD = 3
WINDOW_RADIUS_WEEKS = 3

# Prior standard deviation of the daily growth rate. The less evidence there is for a trend, the
# more it is shrunk toward zero.
PLAUSIBLE_GROWTH = 0.005


def volume_forecast(
    credit_df: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    half_life_days: float = 28,
) -> DataFrame:
    """Return daily `forecast` and `actual` applications per product and channel from `start_date`.

    A single channel is too noisy to estimate weekly seasonality or trend, so both are fitted per
    product: each weekday's mean, with outliers replaced by the rolling median, times a linear
    trend. The result is allocated to channels by historical share. All days before `start_date`
    are used, with exponentially decaying weights that halve every `half_life_days`.
    """
    history_df = credit_df.filter(F.col("biz_date") < F.lit(start_date))
    end_date = F.date_add(F.lit(start_date), horizon_days - 1)
    date_spine = history_df.agg(F.sequence(F.min("biz_date"), end_date)).scalar()
    report_date = F.col("biz_date").alias("report_date")
    events_df = credit_df.select(*SERIES_KEYS, report_date, F.lit(1).alias("actual"))
    daily_df = roll_forward(
        events_df, history_df.select(*SERIES_KEYS).distinct(), date_spine, {}
    )

    day_index = F.date_diff("report_date", F.lit(start_date))
    series_window = Window.partitionBy(*SERIES_KEYS)
    weekday_window = Window.partitionBy(*SERIES_KEYS, F.weekday("report_date"))
    median_window = weekday_window.orderBy("report_date").rowsBetween(
        -WINDOW_RADIUS_WEEKS, WINDOW_RADIUS_WEEKS
    )

    def weighted_sum(value: Column, window: WindowSpec) -> Column:
        return F.sum(
            F.when(day_index < 0, F.pow(2.0, day_index / half_life_days) * value)
        ).over(window)

    def weekday_mean(value: Column) -> Column:
        return safe_ratio(
            weighted_sum(value, weekday_window), weighted_sum(F.lit(1), weekday_window)
        )

    total = F.col("total")
    median = F.col("usual")
    cleaned_total = F.col("steady")
    baseline = F.col("typical")
    offset = F.col("offset")
    outlier_threshold = F.greatest(
        OUTLIER_RELATIVE_THRESHOLD * median,
        OUTLIER_DEVIATION_THRESHOLD * F.sqrt(median + 1),
    )
    data_precision = weighted_sum(baseline * offset**2, series_window)
    growth_rate = weighted_sum((cleaned_total - baseline) * offset, series_window) / (
        data_precision + PLAUSIBLE_GROWTH**-2
    )
    channel_share = safe_ratio(
        weighted_sum(F.col("seen"), series_window), weighted_sum(total, series_window)
    )
    return (
        daily_df.withColumn("seen", F.when(day_index < 0, F.col("actual")))
        .withColumn(
            "total", F.sum("seen").over(Window.partitionBy("product", "report_date"))
        )
        .withColumn("usual", F.percentile(total, 0.5).over(median_window))
        .withColumn(
            "steady",
            F.when(F.abs(total - median) > outlier_threshold, median).otherwise(total),
        )
        .withColumns(
            {
                "typical": weekday_mean(cleaned_total),
                "offset": day_index - weekday_mean(day_index),
            }
        )
        .withColumn(
            "forecast",
            F.greatest(
                baseline * (1 + growth_rate * offset) * channel_share, F.lit(0.0)
            ),
        )
        .filter(day_index >= 0)
        .select(
            F.col("report_date").alias("biz_date"), *SERIES_KEYS, "actual", "forecast"
        )
    )
