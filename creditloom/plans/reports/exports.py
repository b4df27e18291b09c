"""Report exports: monthly Excel workbooks, and detail sheets too large for a workbook."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.domain import REJECTED, has_status, is_approved, is_paid_out
from creditloom.functions.dates import month_of
from creditloom.functions.numbers import money_sum, ratio
from creditloom.runtime import cached
from creditloom.scope import FULL_SCOPE, Scope
from creditloom.sources.bundle import Sheet, write_report_bundle
from creditloom.sources.tables import Tables
from creditloom.sources.workbook import (
    Worksheet,
    export_workbooks,
    read_workbooks,
    typed_lines,
)

WORKBOOK_KEY = ["product", "month_start"]


def _aggregate_daily_totals(
    df: DataFrame, date_col: str, pass_condition: Column
) -> DataFrame:
    month_start = month_of(date_col).alias("month_start")
    report_date = F.col(date_col).alias("report_date")
    return (
        df.groupBy("product", month_start, report_date)
        .agg(
            F.count("*").alias("records"),
            F.count_if(pass_condition).alias("passed"),
            money_sum("amount", pass_condition).alias("amount"),
        )
        .select("*", ratio("pass_rate", "passed", "records"))
    )


def run_monthly_workbooks(tables: Tables, out: str) -> DataFrame:
    """Write a workbook per product and month, and return the rows read back from the files.

    The `credit` and `drawdown` sheets have one row per day with the total record count, the count
    and amount of passed (approved or paid out) records, and the pass rate.
    """
    with (
        cached(
            _aggregate_daily_totals(
                tables["credit_application"], "biz_date", is_approved()
            )
        ) as credit,
        cached(
            _aggregate_daily_totals(tables["drawdown"], "draw_date", is_paid_out())
        ) as drawdowns,
    ):
        sort_cols = ["report_date"]
        sheets = [
            Worksheet("credit", credit, sort_cols),
            Worksheet("drawdown", drawdowns, sort_cols),
        ]
        export_workbooks(sheets, WORKBOOK_KEY, out)
    return typed_lines(
        read_workbooks(credit.sparkSession, out), credit.drop(*WORKBOOK_KEY).schema
    )


def run_detail_report(tables: Tables, out: str, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Publish each day's `approvals`, `rejections` and `payouts` in full; return the manifest."""
    credit = tables["credit_application"]
    drawdowns = tables["drawdown"]
    details = [
        ("approvals", credit.filter(is_approved()), "biz_date"),
        ("rejections", credit.filter(has_status(REJECTED)), "biz_date"),
        ("payouts", drawdowns.filter(is_paid_out()), "draw_date"),
    ]
    sheets = [
        Sheet(name, df, date_col, "amount", is_detail=True)
        for name, df, date_col in details
    ]
    report_dates = credit.select("biz_date").union(drawdowns.select("draw_date"))
    return write_report_bundle(sheets, out, scope, report_dates)
