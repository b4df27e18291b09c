"""Price increase monitoring, and customer borrowing before and after an increase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.domain import is_paid_out
from creditloom.functions.numbers import MONEY_TOTAL, ratio, safe_ratio
from creditloom.operators.calendar import add_rate_alerts
from creditloom.operators.joins import lookup_join, semi_join
from creditloom.operators.ranges import RangeSum, window_totals
from creditloom.operators.rows import union_by_name
from creditloom.plans.metrics.conversion import conversion_rates, link_drawdowns
from creditloom.plans.pricing.changes import LOWERED, PRICE_KEY, RAISED, price_changes
from creditloom.runtime import cached, materialize
from creditloom.scope import FULL_SCOPE, Scope
from creditloom.sources.bundle import Sheet, write_report_bundle
from creditloom.sources.tables import Tables

# Sort columns for each tab of the daily workbook.
WORKBOOK_TABS = {"raise_summary": ["product"], "draw_rates": ["product", "price_label"]}

_REPORT_COLUMNS = (
    "application_id",
    *PRICE_KEY,
    "biz_date",
    "amount",
    "previous_rate",
    "annual_rate",
)


def raise_summary(changes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count price increases and decreases per group, and compute the mean increase.

    `raised_share` is relative to the approvals that have a previous rate.
    """
    is_raised = F.col("price_label") == RAISED
    return (
        changes.groupBy(*by)
        .agg(
            F.count("*").alias("approvals"),
            F.count("change_bp").alias("compared"),
            F.count_if(is_raised).alias("raised"),
            F.count_if(F.col("price_label") == LOWERED).alias("lowered"),
            F.sum(F.when(is_raised, F.col("change_bp"))).alias("total_rise"),
        )
        .select(
            "*",
            ratio("raised_share", "raised", "compared"),
            safe_ratio("total_rise", "raised").alias("mean_rise_bp"),
        )
        .drop("total_rise")
    )


def raise_alerts(changes: DataFrame) -> DataFrame:
    """Compare the daily share of price increases with a trailing four-week baseline.

    A HIGH alert marks the start of a repricing wave, announced or not. See `add_rate_alerts`.
    """
    daily = raise_summary(changes, ["biz_date", "product"]).select(
        "biz_date", "product", "compared", "raised", "raised_share"
    )
    return add_rate_alerts(daily, ["product"], "biz_date", "raised", "compared")


def draw_rates_by_label(
    changes: DataFrame, drawdowns: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the draw rate and utilisation of approvals per group and `price_label`."""
    return conversion_rates(
        link_drawdowns(changes, drawdowns), [*by, "price_label"]
    ).select(
        *by,
        "price_label",
        F.col("approved").alias("approvals"),
        "drawn",
        "approved_amount",
        "drawn_amount",
        "draw_rate",
        "utilisation",
    )


def _price_history(applications: DataFrame, scope: Scope) -> DataFrame:
    """Return in-scope applications plus earlier ones for the same customer and product."""
    history = Scope(products=scope.products).select(applications, "biz_date")
    if not scope.days:
        return history
    customers = scope.select(applications, "biz_date").select(*PRICE_KEY).distinct()
    history_to_date = history.filter(F.col("biz_date") <= F.lit(max(scope.days)))
    return semi_join(history_to_date, materialize(customers, "customers"))


def run_price_raise_monitor(
    tables: Tables, out: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Publish `raise_summary`, `draw_rates` and `raised_applications`; return the summary.

    Prices are compared over all earlier history before the report's days are picked out, so a
    day's figures are the same whichever days are run.
    """
    history = _price_history(tables["credit_application"], scope)
    changes = scope.select(price_changes(history), "biz_date")
    by = ["biz_date", "product"]
    with cached(
        changes.select(*_REPORT_COLUMNS, "change_bp", "price_label", "status")
    ) as changes:
        drawdowns = tables["drawdown"].filter(scope.may_join(changes, "application_id"))
        summary = Sheet("raise_summary", raise_summary(changes, by), "biz_date")
        increases = changes.filter(F.col("price_label") == RAISED).select(
            *_REPORT_COLUMNS, "change_bp"
        )
        sheets = [
            summary,
            Sheet(
                "draw_rates", draw_rates_by_label(changes, drawdowns, by), "biz_date"
            ),
            Sheet(
                "raised_applications", increases, "biz_date", "amount", is_detail=True
            ),
        ]
        write_report_bundle(sheets, out, scope)
    return summary.table(out).read(scope)


def borrowing_around_raises(
    changes: DataFrame, drawdowns: DataFrame, days: int = 30
) -> DataFrame:
    """Aggregate payouts for the same customer and product in the `days` before and after each increase.

    The "after" window starts on the day of the increase. Totals are computed once per customer,
    product and day, which avoids a many-to-many join between increases and payouts.
    """
    daily_key = [*PRICE_KEY, "biz_date"]
    increases = materialize(
        changes.filter(F.col("price_label") == RAISED).select(
            "application_id", *daily_key
        ),
        "raises",
    )
    payouts = drawdowns.filter(is_paid_out()).select(
        *PRICE_KEY, F.col("draw_date").alias("biz_date"), "drawdown_id", "amount"
    )
    daily = (
        union_by_name([increases, payouts])
        .groupBy(*daily_key)
        .agg(
            F.count("application_id").alias("raises"),
            F.count("drawdown_id").alias("draws"),
            F.sum("amount").alias("amount"),
        )
    )
    range_sums = {
        "draws_before": RangeSum("draws", -days, -1),
        "amount_before": RangeSum("amount", -days, -1),
        "draws_after": RangeSum("draws", 0, days - 1),
        "amount_after": RangeSum("amount", 0, days - 1),
    }
    totals = (
        window_totals(daily, PRICE_KEY, F.unix_date("biz_date"), range_sums)
        .filter(F.col("raises") > 0)
        .select(*daily_key, *range_sums)
        .withColumns(
            {
                name: F.col(name).cast(MONEY_TOTAL)
                for name in ("amount_before", "amount_after")
            }
        )
    )
    return lookup_join(increases, totals, daily_key, ["application_id"]).select(
        *increases.columns, *range_sums
    )
