"""Survival analysis of waiting times with right censoring and competing risks.

Dropping censored observations biases recent durations downward, and treating a competing event as
censoring overstates the event of interest. The Aalen-Johansen (1978) estimator avoids both: at
each time, it weights each event's cause-specific hazard by the probability of surviving until then.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import mark_ratio, safe_ratio
from creditloom.operators.calendar import day_range_window

# An incidence exactly at a threshold such as 0.5 must count as reaching it despite rounding error.
_ROUNDING_TOLERANCE = 1e-9


def cumulative_incidence(
    observations: DataFrame,
    keys: Sequence[str],
    duration_col: str,
    events: Mapping[str, Column],
) -> DataFrame:
    """Return each group's cumulative incidence curves, with one row per distinct duration.

    `events` are named, mutually exclusive conditions. An observation that meets none is `censored`:
    it was still open after its duration, and is at risk up to and including it. Each row has the
    number `at_risk`, the count of each event, and each event's cumulative incidence `<name>_share`.

    Rows are first aggregated by duration, so the duration range bounds group size; use whole units.
    """
    window = Window.partitionBy(*keys).orderBy(duration_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_events = sum(map(F.col, events))
    at_risk = F.col("at_risk")
    event_counts = [
        F.count_if(has_event).alias(name) for name, has_event in events.items()
    ]
    prior_exits = F.coalesce(F.sum("_leaving").over(preceding_window), F.lit(0))
    # Kaplan-Meier product. A factor can be 0 only in a group's last row, so no later row uses it.
    survival = F.exp(
        F.coalesce(
            F.sum(F.log1p(-total_events / at_risk)).over(preceding_window), F.lit(0.0)
        )
    )
    incidences = [
        mark_ratio(
            F.sum(F.col("_surviving") * F.col(name) / at_risk).over(running_window),
            f"{name}_share",
        )
        for name in events
    ]
    censored = (F.col("_leaving") - total_events).alias("censored")
    return (
        observations.groupBy(*keys, duration_col)
        .agg(F.count("*").alias("_leaving"), *event_counts)
        .withColumn("at_risk", F.sum("_leaving").over(full_window) - prior_exits)
        .withColumn("_surviving", survival)
        .select(*keys, duration_col, "at_risk", *events, censored, *incidences)
    )


def conditional_incidence(
    event: str,
    events: Iterable[str],
    keys: Sequence[str],
    duration_col: str,
    horizon: int | None = None,
) -> Column:
    """Return the probability of `event` given survival past a row, from the curves of all `events`.

    With `horizon`, the event must occur within that many more units. Returns 0 if none survive.
    """
    frame_end = Window.unboundedFollowing if horizon is None else horizon
    window = (
        Window.partitionBy(*keys)
        .orderBy(duration_col)
        .rangeBetween(Window.unboundedPreceding, frame_end)
    )
    increase = F.max(f"{event}_share").over(window) - F.col(f"{event}_share")
    survival = 1 - sum(F.col(f"{name}_share") for name in events)
    return F.when(increase > 0, increase / F.greatest(survival, increase)).otherwise(
        0.0
    )


def incidence_at_horizon(incidence_col: str, duration_col: str, horizon: int) -> Column:
    """Aggregate a curve to its incidence at `horizon`. The curve is flat after its last row."""
    incidence = F.max(
        F.when(F.col(duration_col) <= horizon, F.col(incidence_col)).otherwise(0.0)
    )
    return F.least(incidence, F.lit(1.0))


def time_to_incidence(
    incidence_col: str, duration_col: str, threshold: float
) -> Column:
    """Aggregate a curve to the first duration at which it reaches `threshold`, or null if never."""
    return F.min(
        F.when(
            F.col(incidence_col) > threshold - _ROUNDING_TOLERANCE, F.col(duration_col)
        )
    )


def expected_event_counts(
    observations: DataFrame,
    keys: Sequence[str],
    day_col: str,
    duration_col: str,
    has_event: Column,
    baseline_days: int,
) -> DataFrame:
    """Return observed (`ended`) and baseline `expected` event counts per key and day.

    Durations are bucketed into bands that double in width. A band's hazard rate is its events per
    unit of exposure over the preceding `baseline_days` (Breslow and Day, 1987). A day's expected
    count applies these rates to its own exposure, so each observation contributes all its time at
    risk, whatever its outcome. Bands with no baseline exposure are excluded.
    """
    band = F.col("_band")
    last_band = F.col("_last_band")
    width = F.call_function("shiftleft", F.lit(1).cast("bigint"), band)
    time_at_risk = F.col(duration_col) + 1
    exposure = F.when(band < last_band, F.col("_waits") * width).otherwise(
        F.col("_units") - F.col("_waits") * (width - 1)
    )
    baseline_window = day_range_window([*keys, band], day_col, -baseline_days, -1)
    hazard_rate = safe_ratio(
        F.sum("_ended").over(baseline_window), F.sum("_spent").over(baseline_window)
    )
    return (
        observations.groupBy(
            *keys, day_col, (F.length(F.bin(time_at_risk)) - 1).alias("_last_band")
        )
        .agg(
            F.count("*").alias("_waits"),
            F.sum(time_at_risk).alias("_units"),
            F.count_if(has_event).alias("_ended"),
        )
        .withColumn("_band", F.explode(F.sequence(F.lit(0), last_band)))
        .groupBy(*keys, day_col, band)
        .agg(
            F.sum(exposure).alias("_spent"),
            F.sum(F.when(band == last_band, F.col("_ended")).otherwise(0)).alias(
                "_ended"
            ),
        )
        .withColumn("_pace", hazard_rate)
        .groupBy(day_col, *keys)
        .agg(
            F.sum(
                F.when(F.col("_pace").isNotNull(), F.col("_ended")).otherwise(0)
            ).alias("ended"),
            F.sum(F.col("_pace") * F.col("_spent")).alias("expected"),
        )
    )
