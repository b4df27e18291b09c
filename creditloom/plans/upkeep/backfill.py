"""Resumable backfill of daily metrics, processed one month at a time."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.domain import is_approved, is_paid_out
from creditloom.functions.numbers import money_sum
from creditloom.operators.rows import union_by_name
from creditloom.scope import Scope
from creditloom.sources.daily_table import DailyTable
from creditloom.sources.journal import Journal
from creditloom.sources.tables import Tables


def _union_dated_records(tables: Tables) -> DataFrame:
    applications = tables["credit_application"].withColumn("is_approved", is_approved())
    drawdowns = tables["drawdown"].withColumn("is_paid_out", is_paid_out())
    return union_by_name(
        [
            applications.withColumnRenamed("biz_date", "report_date"),
            drawdowns.withColumnRenamed("draw_date", "report_date"),
        ]
    )


def daily_figures(tables: Tables) -> DataFrame:
    """Aggregate applications, approvals and payouts for each date and product in either table."""
    approved = F.col("is_approved")
    paid_out = F.col("is_paid_out")
    return (
        _union_dated_records(tables)
        .groupBy("report_date", "product")
        .agg(
            F.count_if(F.col("drawdown_id").isNull()).alias("applications"),
            F.count_if(approved).alias("approved"),
            money_sum("amount", approved).alias("approved_amount"),
            F.count_if(paid_out).alias("payouts"),
            money_sum("amount", paid_out).alias("paid_amount"),
        )
    )


def get_history_date_range(tables: Tables) -> tuple[date, date] | None:
    """Return the earliest and latest application or drawdown date, or None if there are none."""
    start, end = (
        _union_dated_records(tables)
        .agg(F.min("report_date"), F.max("report_date"))
        .first()
    )
    return (start, end) if start else None


def split_by_month(start: date, end: date) -> Iterator[tuple[date, date]]:
    """Split a date range into inclusive (start, end) pairs, one per calendar month."""
    while start <= end:
        next_month = (start.replace(day=1) + timedelta(32)).replace(day=1)
        yield start, min(next_month - timedelta(1), end)
        start = next_month


def run_backfill(
    tables: Tables,
    out: str,
    date_range: tuple[date, date] | None = None,
    stop_after: date | None = None,
) -> DailyTable:
    """Backfill the `daily_figures` table for `date_range`, which defaults to the full history.

    A month is checkpointed in the journal once all its days are written. A rerun skips completed
    months and reprocesses the others in full, so an interruption causes no gaps or duplicates.
    `stop_after` ends this run after the given date, for example to fit a maintenance window.
    """
    metrics = daily_figures(tables)
    table = DailyTable(metrics.sparkSession, f"{out}/daily_figures", "report_date")
    journal = Journal(metrics.sparkSession, f"{out}/backfilled_months")
    date_range = date_range or get_history_date_range(tables)
    if date_range is None:
        table.replace(metrics)
        return table

    completed_months = journal.steps()
    for start, end in split_by_month(*date_range):
        month_key = f"{start:%Y%m%d}-{end:%Y%m%d}"
        if month_key in completed_months:
            continue
        effective_end = min(end, stop_after or end)
        table.replace(metrics, Scope.between(start, effective_end))
        if effective_end < end:
            break
        journal.record(month_key)
    return table
