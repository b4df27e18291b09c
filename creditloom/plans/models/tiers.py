"""Learn the risk score cut-offs that best separate approved from rejected applications."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.domain import is_approved, is_decided
from creditloom.functions.numbers import MONEY
from creditloom.runtime import materialize


def find_min_gini_splits(
    application_counts: Sequence[int], approved_counts: Sequence[int], bands: int
) -> list[int]:
    """Return the starting bin index of each band after the first, minimising total Gini impurity.

    Dynamic programming finds the global optimum, which a greedy decision tree can miss.
    """
    if not 1 <= bands <= len(application_counts):
        raise ValueError(f"cannot make {bands} bands of {len(application_counts)} bins")
    cum_total, cum_approved = (
        np.cumsum([0, *counts], dtype=float)
        for counts in (application_counts, approved_counts)
    )
    band_total = cum_total - cum_total[:, None]
    band_approved = cum_approved - cum_approved[:, None]
    impurity = band_approved * (band_total - band_approved) / np.maximum(band_total, 1)
    impurity[np.tril_indices_from(impurity)] = np.inf

    min_costs, backpointers = impurity[0], []
    for _ in range(bands - 1):
        candidate_costs = min_costs[:, None] + impurity
        min_costs = candidate_costs.min(axis=0)
        backpointers.append(candidate_costs.argmin(axis=0))
    splits = [len(application_counts)]
    for best_starts in reversed(backpointers):
        splits.insert(0, int(best_starts[splits[0]]))
    return splits[:-1]


def learn_tier_cutoffs(
    credit_df: DataFrame,
    profiles_df: DataFrame,
    bands: int = 4,
    bin_width: int = 100,
    max_score: int = 10_000,
) -> DataFrame:
    """Return the bounds and exact counts of each learned band, numbered by ascending score.

    Cut-offs are multiples of `bin_width` below `max_score`, and the outer bounds are null. Spark
    aggregates the decisions into a fixed-size histogram, and the split search runs on the driver.
    """
    num_bins = max_score // bin_width
    decisions_df = (
        credit_df.filter(is_decided())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("applications"),
            F.count_if(is_approved()).alias("approved"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("applications", "approved")]
    empty_bins_df = credit_df.sparkSession.range(num_bins, numPartitions=1).toDF("bin")
    histogram_df = materialize(
        decisions_df.join(profiles_df.filter(F.col("risk_score") >= 0), "customer_id")
        .withColumn(
            "bin",
            F.least(
                (F.col("risk_score") / bin_width).cast("bigint"), F.lit(num_bins - 1)
            ),
        )
        .unionByName(empty_bins_df, allowMissingColumns=True)
        .groupBy("bin")
        .agg(*sum_exprs)
        .fillna(0),
        "score-histogram",
    )
    _, application_counts, approved_counts = zip(*sorted(histogram_df.collect()))
    splits = find_min_gini_splits(application_counts, approved_counts, bands)

    band_no = sum(((F.col("bin") >= split).cast("int") for split in splits), F.lit(1))
    cutoffs = (None, *(split * bin_width for split in splits), None)
    bounds = F.array(*[F.lit(cutoff).cast(MONEY) for cutoff in cutoffs])
    return (
        histogram_df.groupBy(band_no.alias("band_no"))
        .agg(*sum_exprs)
        .select(
            "band_no",
            F.get(bounds, F.col("band_no") - 1).alias("lo"),
            F.get(bounds, F.col("band_no")).alias("hi"),
            "applications",
            "approved",
        )
    )
