"""Event log health metrics, computed with fixed-size sketches in one pass with minimal shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import all_present
from creditloom.functions.dates import day_of, elapsed

DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# A frequent-items sketch tracking k items has a count error of at most this factor * rows / k.
_SKETCH_ERROR_FACTOR = 3.5


def log_delay(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate ingestion delay quantiles by day and stage, for choosing a safe reporting cut-off.

    Redeliveries are included. Each quantile is an observed delay, accurate to `rank_error` in rank.
    """
    delay = elapsed("ts", "logged_at", per_second=1000)
    accuracy = math.ceil(1 / rank_error)
    quantiles = F.percentile_approx(delay, list(DELAY_QUANTILES.values()), accuracy)
    return (
        events.filter(all_present("ts"))
        .groupBy(day_of("ts").alias("event_date"), "stage")
        .agg(
            F.count("*").alias("deliveries"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
            F.max(delay).alias("max_ms"),
        )
    )


def noisy_cases(
    events: DataFrame, min_share: float = 0.02, max_error: float = 0.004
) -> DataFrame:
    """Find each day's heavy-hitter cases and their estimated row counts.

    Estimates are accurate to `max_error` of the day's rows. Every case with at least `min_share`
    of the rows is returned, and no case with less than `min_share - 2 * max_error`.
    """
    share_threshold = min_share - max_error
    top_cases = F.call_function(
        "approx_top_k",
        F.col("case_id"),
        F.lit(math.ceil(1 / (share_threshold - max_error))),
        F.lit(math.ceil(_SKETCH_ERROR_FACTOR / max_error)),
    )
    return (
        events.filter(all_present("case_id", "ts"))
        .groupBy(day_of("ts").alias("event_date"))
        .agg(top_cases.alias("heaviest"), F.count("*").alias("day_rows"))
        .select(
            "event_date",
            F.inline("heaviest").alias("case_id", "estimated_rows"),
            "day_rows",
        )
        .filter(F.col("estimated_rows") >= share_threshold * F.col("day_rows"))
    )
