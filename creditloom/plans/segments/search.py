"""Search all combinations of application and profile dimensions for conversion outliers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.domain import is_approved
from creditloom.functions.dates import month_of
from creditloom.functions.numbers import ratio, safe_ratio
from creditloom.operators.iceberg import iceberg_cube, with_parents
from creditloom.plans.metrics.conversion import link_drawdowns
from creditloom.plans.metrics.summaries import approval_rate
from creditloom.plans.segments.profiles import with_risk_tier
from creditloom.plans.segments.whitelists import match_whitelist
from creditloom.sources.bundle import write_snapshots
from creditloom.sources.tables import Tables

SEARCH_DIMENSIONS = (
    *("product", "channel", "month_start", "risk_tier"),
    *("home_region", "home_city", "segment", "is_listed"),
)

# Minimum support: a segment needs both this application count and this share of all applications.
MIN_APPLICATIONS = 20
MIN_SHARE = 0.001


def enrich_applications(tables: Tables) -> DataFrame:
    """Add the month, customer profile, risk tier, whitelists and payouts to each application."""
    applications = tables["credit_application"]
    flagged = match_whitelist(applications, tables["whitelist"])
    with_profiles = with_risk_tier(
        flagged, tables, "application_id", sample_from=applications
    )
    with_payouts = link_drawdowns(with_profiles, tables["drawdown"])
    return with_payouts.withColumn("month_start", month_of("biz_date"))


def search_segments(
    applications: DataFrame,
    dims: Sequence[str] = SEARCH_DIMENSIONS,
    min_applications: int = MIN_APPLICATIONS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Compute conversion metrics for each segment that meets minimum support.

    `applications` is the output of `enrich_applications`. `lift` is the segment's overall rate
    divided by the portfolio's, or null if the portfolio's rate is 0.
    """
    measures = [
        F.count_if(is_approved()).alias("approved"),
        F.count_if(is_approved() & (F.col("draws") > 0)).alias("drawn"),
    ]
    cube = iceberg_cube(
        applications, dims, measures, min_applications, min_share, "applications"
    )
    rates = cube.select(
        "*", approval_rate(), ratio("overall_rate", "drawn", "applications")
    )
    baseline = rates.filter(F.col("total_level") == 2 ** len(dims) - 1).agg(
        F.max("overall_rate")
    )
    return rates.withColumn("lift", safe_ratio("overall_rate", baseline.scalar()))


def find_standout_segments(
    segments: DataFrame, dims: Sequence[str] = SEARCH_DIMENSIONS, alpha: float = 0.05
) -> DataFrame:
    """Filter `search_segments` output to segments whose conversion no parent segment explains.

    A high-converting tier inflates thousands of its subsegments. Each segment is therefore tested
    against the rest of each parent, and kept only if it deviates from all of them in the same
    direction. Its `z_score` is the deviation closest to zero. To correct for multiple comparisons,
    the threshold grows with the number of segments, bounding the family-wise error rate at `alpha`
    under the normal approximation.
    """
    parent = F.col("parent")
    size = F.col("applications")
    expected = size * parent.overall_rate
    variance = expected * (1 - parent.overall_rate) * (1 - size / parent.applications)
    z_score = F.coalesce(
        safe_ratio(F.col("drawn") - expected, F.sqrt(variance)), F.lit(0.0)
    )
    weakest_z = F.greatest(F.min(z_score), F.lit(0.0)) + F.least(
        F.max(z_score), F.lit(0.0)
    )
    z_threshold = math.sqrt(2 * math.log(max(segments.count(), 1) / alpha))
    scored = (
        with_parents(segments, dims)
        .groupBy(*segments.columns)
        .agg(weakest_z.alias("z_score"))
    )
    return scored.filter(F.abs("z_score") > z_threshold)


def run_segment_search(
    tables: Tables,
    output_dir: str,
    dims: Sequence[str] = SEARCH_DIMENSIONS,
    min_applications: int = MIN_APPLICATIONS,
    min_share: float = MIN_SHARE,
) -> dict[str, DataFrame]:
    """Publish the `segments` meeting minimum support and their `standouts`; return both by name."""
    segments = search_segments(
        enrich_applications(tables), dims, min_applications, min_share
    )
    snapshots = write_snapshots({"segments": segments}, output_dir)
    standouts = find_standout_segments(snapshots["segments"], dims)
    return snapshots | write_snapshots({"standouts": standouts}, output_dir)
