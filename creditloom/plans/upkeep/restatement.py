"""Restate published payout totals for drawdowns booked after the publication cutoff."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.domain import is_paid_out
from creditloom.functions.numbers import money_sum
from creditloom.runtime import cached, run_concurrently
from creditloom.scope import FULL_SCOPE, Scope
from creditloom.sources.daily_table import DailyTable
from creditloom.sources.tables import Tables

# Daily totals are published at 06:00 the next day.
PUBLICATION_DELAY = timedelta(days=1, hours=6)

_KEYS = ("draw_date", "product")


def compute_payout_versions(
    drawdowns: DataFrame, delay: timedelta = PUBLICATION_DELAY
) -> DataFrame:
    """Aggregate payouts per date and product as `published` (on-time rows) and `restated` (all)."""
    is_on_time = F.col("booked_at") < F.col("draw_date").cast("timestamp_ntz") + F.lit(
        delay
    )
    return (
        drawdowns.filter(is_paid_out())
        .groupBy(*_KEYS)
        .agg(
            F.count_if(is_on_time).alias("published_draws"),
            money_sum("amount", is_on_time).alias("published_amount"),
            F.count("*").alias("restated_draws"),
            money_sum("amount").alias("restated_amount"),
            money_sum("amount", ~is_on_time).alias("correction"),
            F.max("booked_at").alias("last_booked_at"),
        )
    )


def _select_version_totals(versions: DataFrame, version: str) -> DataFrame:
    totals = versions.select(*_KEYS, f"{version}_draws", f"{version}_amount")
    return totals.toDF(*_KEYS, "draws", "paid_amount").filter(F.col("draws") > 0)


def run_first_publication(
    tables: Tables, out: str, scope: Scope = FULL_SCOPE
) -> DailyTable:
    """Write `daily_payouts` as of each date's publication cutoff."""
    versions = compute_payout_versions(tables["drawdown"])
    payouts_table = DailyTable(
        versions.sparkSession, f"{out}/daily_payouts", "draw_date"
    )
    payouts_table.replace(_select_version_totals(versions, "published"), scope)
    return payouts_table


def run_restatement(tables: Tables, out: str, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Overwrite only the dates in `daily_payouts` that have late bookings.

    Also writes and returns the `corrections` log, with one row per changed date and product.
    """
    versions = compute_payout_versions(scope.select(tables["drawdown"], "draw_date"))
    spark = versions.sparkSession
    payouts_table = DailyTable(spark, f"{out}/daily_payouts", "draw_date")
    corrections_table = DailyTable(
        spark, f"{out}/corrections", "draw_date", by_month=True
    )
    with cached(versions):
        corrections = versions.filter(
            F.col("restated_draws") > F.col("published_draws")
        )
        affected_scope = Scope(
            corrections.agg(F.collect_set("draw_date")).first()[0], scope.products
        )
        run_concurrently(
            spark,
            partial(
                payouts_table.replace,
                _select_version_totals(versions, "restated"),
                affected_scope,
            ),
            partial(corrections_table.replace, corrections, scope),
        )
    return corrections_table.read(scope)
