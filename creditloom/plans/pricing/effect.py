"""Estimate the causal effect of a price increase on the draw rate.

Customers with a price increase (treated) and an unchanged price (controls) differ beforehand, so
their raw draw rates are not comparable. This module uses coarsened exact matching (Iacus, King and
Porro, 2012): each treated approval is matched to controls in the same stratum of covariates known
at approval time, falling back to the next coarser stratum if there are none.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.columns import holds
from creditloom.functions.numbers import ratio, safe_ratio
from creditloom.operators.joins import lookup_join
from creditloom.plans.metrics.conversion import days_to_first_draw, link_drawdowns
from creditloom.plans.pricing.changes import RAISED, SAME, price_changes
from creditloom.plans.segments.profiles import with_risk_tier
from creditloom.runtime import materialize
from creditloom.sources.tables import Tables

# Bin width used to coarsen the previous rate for matching.
RATE_BAND = Decimal("0.03")

# Matching covariates, dropped one at a time from last to first until a match is found.
STRATA = ("channel", "previous_band", "quarter")

# Standard normal quantile for a 95% confidence interval.
Z_95 = 1.96

_COUNT_COLUMNS = ("raised", "raised_drew", "unchanged", "unchanged_drew", "rise_bp")


def repriced_approvals(tables: Tables, horizon_days: int) -> DataFrame:
    """Return treated and control approvals with their strata and a `drew` flag for the horizon.

    Approvals too recent to have been observed for the full horizon are excluded.
    """
    applications = tables["credit_application"]
    drawdowns = tables["drawdown"]
    age_days = F.date_diff(drawdowns.agg(F.max("draw_date")).scalar(), "biz_date")
    eligible = price_changes(applications).filter(
        F.col("price_label").isin(RAISED, SAME) & (age_days >= horizon_days)
    )
    tiered = with_risk_tier(
        eligible, tables, "application_id", sample_from=applications
    )
    return link_drawdowns(tiered, drawdowns).withColumns(
        {
            "is_raised": F.col("price_label") == RAISED,
            "drew": holds(days_to_first_draw() <= horizon_days),
            "previous_band": F.floor(F.col("previous_rate") / RATE_BAND),
            "quarter": F.trunc("biz_date", "quarter"),
        }
    )


def _match_cells(
    cells: DataFrame, by: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Match each cell's treated approvals in the finest stratum that has controls.

    For treated approvals, adds `given_up` (the number of covariates dropped) and `expected_rate`.
    Each control represents `weight` treated approvals, of which `weighted_rate` are expected to draw.
    """
    windows = [
        Window.partitionBy(*by, *strata[:prefix_len])
        for prefix_len in range(len(strata), -1, -1)
    ]
    control_counts = [F.sum("unchanged").over(window) for window in windows]
    rates = list(
        map(safe_ratio, map(F.sum("unchanged_drew").over, windows), control_counts)
    )
    num_dropped = F.col("given_up")
    weights = [
        safe_ratio(
            F.sum(F.when(num_dropped == depth, F.col("raised")).otherwise(0)).over(
                window
            ),
            n,
        )
        for depth, (window, n) in enumerate(zip(windows, control_counts))
    ]
    return (
        cells.withColumn("given_up", sum((n == 0).cast("int") for n in control_counts))
        .withColumn("expected_rate", F.coalesce(*rates))
        .withColumn("weight", sum(weights))
        .withColumn(
            "weighted_rate", sum(weight * rate for weight, rate in zip(weights, rates))
        )
        .fillna(0, ["weight", "weighted_rate"])
    )


def _clustered_jackknife_variance(
    customers: DataFrame, cells: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Estimate the effect's variance per `group` with a jackknife clustered by customer.

    Sums the squared leave-one-customer-out changes in the effect. The variance is null if one
    customer accounts for all treated approvals or all controls.
    """
    group_window = Window.partitionBy(*by)
    excess_draws = F.col("raised_drew") - F.col("raised") * F.col("expected_rate")
    cell_stats = cells.select(
        "cell",
        "expected_rate",
        "weight",
        "weighted_rate",
        F.sum("raised").over(group_window).alias("raises"),
        safe_ratio(
            F.sum(excess_draws).over(group_window), F.sum("raised").over(group_window)
        ).alias("effect"),
    )

    def compute_influence(residual: Column, customer_weight: Column) -> Column:
        remaining_weight = F.round(F.max("raises") - F.sum(customer_weight), 6)
        return safe_ratio(F.sum(residual), remaining_weight)

    raised = F.col("raised")
    unchanged = F.col("unchanged")
    weight = F.col("weight")
    control_residual = weight * F.col("unchanged_drew") - unchanged * F.col(
        "weighted_rate"
    )
    delta = compute_influence(
        excess_draws - raised * F.col("effect"), raised
    ) - compute_influence(control_residual, weight * unchanged)
    return (
        lookup_join(customers, cell_stats, ["cell"], spread_by=["customer_id"])
        .groupBy("group", "customer_id")
        .agg((delta**2).alias("square"))
        .groupBy("group")
        .agg(
            F.when(F.count("square") == F.count("*"), F.sum("square")).alias("variance")
        )
    )


def _smoothed_binomial_variance(successes: str, trials: str) -> Column:
    """Return the binomial variance, Laplace-smoothed to avoid zero variance in small strata."""
    rate = (F.col(successes) + 1) / (F.col(trials) + 2)
    return F.col(trials) * rate * (1 - rate)


def estimate_matched_effect(
    approvals: DataFrame, by: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Estimate the effect per group as the treated draw rate minus the matched control rate.

    `expected_draw_rate` is the control rate, reweighted to the treated approvals' strata. `effect`
    is the difference from that rate, and `naive_gap` is the difference without matching. All treated
    approvals are `matched` unless the group has no controls; `exactly_matched` counts those matched
    on all `strata`.

    The 95% confidence interval is clustered by customer and is never narrower than the interval
    that assumes independent approvals.
    """
    is_raised = F.col("is_raised")
    drew = F.col("drew")
    group_cols = (
        *by,
        *strata,
        F.struct(*by).alias("group"),
        F.struct(*by, *strata).alias("cell"),
    )
    per_customer = approvals.groupBy(*group_cols, "customer_id").agg(
        F.count_if(is_raised).alias("raised"),
        F.count_if(is_raised & drew).alias("raised_drew"),
        F.count_if(~is_raised).alias("unchanged"),
        F.count_if(~is_raised & drew).alias("unchanged_drew"),
        F.sum("change_bp").alias("rise_bp"),
    )
    customers = materialize(per_customer, "customer-cells")
    totals = customers.groupBy(*by, *strata, "group", "cell").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    cells = materialize(_match_cells(totals, by, strata), "matched-cells")

    def sum_matched(value: Column) -> Column:
        return F.sum(F.when(F.col("expected_rate").isNotNull(), value).otherwise(0))

    raised, weight = F.col("raised"), F.col("weight")
    matched = sum_matched(raised)
    observed = sum_matched(F.col("raised_drew"))
    expected = sum_matched(raised * F.col("expected_rate"))
    unclustered_variance = _smoothed_binomial_variance("raised_drew", "raised")
    unclustered_variance += weight**2 * _smoothed_binomial_variance(
        "unchanged_drew", "unchanged"
    )
    naive_gap = safe_ratio(F.sum("raised_drew"), F.sum(raised)) - safe_ratio(
        F.sum("unchanged_drew"), F.sum("unchanged")
    )
    estimates = cells.groupBy(*by, "group").agg(
        F.sum(raised).alias("raises"),
        matched.alias("matched"),
        F.sum(F.when(F.col("given_up") == 0, raised).otherwise(0)).alias(
            "exactly_matched"
        ),
        F.sum(F.when(weight > 0, F.col("unchanged")).otherwise(0)).alias("controls"),
        safe_ratio(sum_matched(F.col("rise_bp")), matched).alias("mean_rise_bp"),
        ratio("draw_rate", observed, matched),
        ratio("expected_draw_rate", expected, matched),
        naive_gap.alias("naive_gap"),
        safe_ratio(observed - expected, matched).alias("effect"),
        safe_ratio(F.sum(unclustered_variance), matched**2).alias("least_variance"),
    )
    variance = F.when(
        F.col("variance").isNotNull(), F.greatest("variance", "least_variance")
    )
    return (
        estimates.filter(F.col("raises") > 0)
        .join(_clustered_jackknife_variance(customers, cells, by), "group")
        .select(
            *estimates.drop("group", "least_variance").columns,
            F.sqrt(variance).alias("standard_error"),
            (F.col("effect") - Z_95 * F.sqrt(variance)).alias("effect_low"),
            (F.col("effect") + Z_95 * F.sqrt(variance)).alias("effect_high"),
            (safe_ratio("effect", "mean_rise_bp") * 100).alias("effect_per_100bp"),
        )
    )


def price_raise_effect(tables: Tables, horizon_days: int = 14) -> DataFrame:
    """Estimate the effect on drawing within `horizon_days` of approval, per product and risk tier."""
    approvals = repriced_approvals(tables, horizon_days)
    return estimate_matched_effect(approvals, ["product", "risk_tier"], STRATA)
