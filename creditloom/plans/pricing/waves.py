"""Detect repricing waves: sustained rises in the share of price increases, too small for a daily alert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import ratio, safe_ratio
from creditloom.operators.changepoints import segment_by_changepoints
from creditloom.operators.cusum import detect_rate_increase
from creditloom.plans.pricing.changes import FIRST, RAISED, price_changes
from creditloom.plans.segments.profiles import with_risk_tier
from creditloom.sources.tables import Tables
from creditloom.sources.versioned_table import VersionedTable

WAVE_SERIES_KEYS = ("product", "risk_tier")


def tiered_comparisons(tables: Tables) -> DataFrame:
    """Return the `price_changes` rows that have a previous rate, with the customer's risk tier."""
    applications = tables["credit_application"]
    comparisons = price_changes(applications).filter(F.col("price_label") != FIRST)
    return with_risk_tier(
        comparisons, tables, "application_id", sample_from=applications
    )


def repricing_waves(
    comparisons: DataFrame, by: Sequence[str] = WAVE_SERIES_KEYS, penalty: float = 2.0
) -> DataFrame:
    """Segment each series by its share of price increases; return each period's dates and mean increase.

    `is_wave` is true if the period's share exceeds that of the whole series. A higher `penalty`
    gives fewer, longer periods; see `segment_by_changepoints`.
    """
    daily = _daily_raises(comparisons, by)
    periods = (
        segment_by_changepoints(daily, by, "biz_date", "raised", "compared", penalty)
        .groupBy(*by, "period_no")
        .agg(
            F.min("biz_date").alias("start_date"),
            F.max("biz_date").alias("end_date"),
            *[F.sum(name).alias(name) for name in ("compared", "raised", "rise_bp")],
        )
    )
    series_window = Window.partitionBy(*by)
    baseline_share = safe_ratio(
        F.sum("raised").over(series_window), F.sum("compared").over(series_window)
    )
    return periods.select(
        "*",
        ratio("raised_share", "raised", "compared"),
        safe_ratio("rise_bp", "raised").alias("mean_rise_bp"),
        (safe_ratio("raised", "compared") > baseline_share).alias("is_wave"),
    ).drop("rise_bp")


def repricing_watch(
    comparisons: DataFrame,
    by: Sequence[str] = WAVE_SERIES_KEYS,
    odds_ratio: float = 2.0,
) -> DataFrame:
    """Detect ongoing waves with a daily CUSUM per series, using only data up to each day.

    Tuned to waves that multiply the odds of an increase by `odds_ratio`; see `detect_rate_increase`.
    """
    daily = _daily_raises(comparisons, by).drop("rise_bp")
    return detect_rate_increase(daily, by, "biz_date", "raised", "compared", odds_ratio)


def run_repricing_watch(tables: Tables, out: str) -> DataFrame:
    """Overwrite and return the `repricing_watch` table, which flags ongoing waves."""
    cusum = repricing_watch(tiered_comparisons(tables))
    return VersionedTable(cusum.sparkSession, f"{out}/repricing_watch").replace(cusum)


def run_repricing_waves(tables: Tables, out: str) -> DataFrame:
    """Overwrite and return the `repricing_waves` table for all products and risk tiers."""
    waves = repricing_waves(tiered_comparisons(tables))
    return VersionedTable(waves.sparkSession, f"{out}/repricing_waves").replace(waves)


def _daily_raises(comparisons: DataFrame, by: Sequence[str]) -> DataFrame:
    is_raised = F.col("price_label") == RAISED
    return comparisons.groupBy(*by, "biz_date").agg(
        F.count("*").alias("compared"),
        F.count_if(is_raised).alias("raised"),
        F.sum(F.when(is_raised, F.col("change_bp"))).alias("rise_bp"),
    )
