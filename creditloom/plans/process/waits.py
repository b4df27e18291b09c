"""Survival analysis of stage waits, with open cases censored to avoid understating recent waits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.domain import CLOSE, STAGES
from creditloom.functions.columns import first_matching_name
from creditloom.functions.dates import day_of, elapsed, timestamp_ntz_literal
from creditloom.functions.numbers import mark_ratio, safe_ratio
from creditloom.operators.calendar import ALERT_Z_SCORE
from creditloom.operators.funnel import compute_stage_times
from creditloom.operators.survival import (
    cumulative_incidence,
    expected_event_counts,
    incidence_at_horizon,
    time_to_incidence,
)
from creditloom.plans.process.stages import filter_events_as_of
from creditloom.runtime import cached
from creditloom.sources.bundle import write_snapshots
from creditloom.sources.tables import Tables

HORIZON_HOURS = (1, 6, 24, 48, 168, 336)

REACHED = "REACHED"
CLOSED = "CLOSED"
OPEN = "OPEN"

_CURVE_KEYS = ["start_date", "stage"]
_SHARE_COLUMNS = ("reached_share", "closed_share")


def stage_waits(
    events: DataFrame, as_of: datetime, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Return one row per case and target `stage` with `start_date`, whole `seconds` and `ending`.

    Reaching a stage starts the wait for the next one. The wait ends when that stage is REACHED,
    when the case is CLOSED, or at `as_of` if still OPEN; ties are broken in that order. A close
    event before the wait started is ignored, since the case must have been reopened.
    """
    stage, event_ts = F.col("stage"), F.col("ts")
    close_times = [
        F.min(F.when((stage == CLOSE) & (event_ts >= F.col(name)), event_ts)).alias(
            f"{name}_closed"
        )
        for name in stages[:-1]
    ]
    event_log = filter_events_as_of(events, as_of).filter(stage.isin(*stages, CLOSE))
    conditions = {name: stage == name for name in stages}
    cases = compute_stage_times(
        event_log.select("case_id", "stage", "ts"),
        "case_id",
        "ts",
        conditions,
        close_times,
    )
    waits = [
        F.struct(
            F.lit(next_stage).alias("stage"),
            F.col(name).alias("started_at"),
            F.col(next_stage).alias("reached_at"),
            F.col(f"{name}_closed").alias("closed_at"),
        )
        for name, next_stage in pairwise(stages)
    ]
    ended_at = F.least("reached_at", "closed_at", timestamp_ntz_literal(as_of))
    outcomes = {
        REACHED: F.col("reached_at") == ended_at,
        CLOSED: F.col("closed_at") == ended_at,
    }
    return (
        cases.select("case_id", F.inline(F.array(*waits)))
        .filter(F.col("started_at").isNotNull())
        .select(
            "case_id",
            "stage",
            day_of("started_at").alias("start_date"),
            elapsed("started_at", ended_at).alias("seconds"),
            first_matching_name(outcomes, OPEN).alias("ending"),
        )
    )


def wait_curves(waits: DataFrame) -> DataFrame:
    """Compute cumulative incidence of REACHED and CLOSED by second, per start date and stage."""
    outcomes = {
        "reached": F.col("ending") == REACHED,
        "closed": F.col("ending") == CLOSED,
    }
    return cumulative_incidence(waits, _CURVE_KEYS, "seconds", outcomes)


def evaluate_curves_at_horizons(
    curves: DataFrame, horizon_hours: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Evaluate the `wait_curves` output at each horizon, with `cases` and `open_cases` counts.

    `median_seconds` is the time at which `reached_share` reaches 50%, or null if it never does.
    """
    horizon_shares = [
        F.struct(
            F.lit(hours).alias("horizon_hours"),
            *[
                incidence_at_horizon(name, "seconds", hours * 3600).alias(name)
                for name in _SHARE_COLUMNS
            ],
        )
        for hours in dict.fromkeys(horizon_hours)
    ]
    return (
        curves.groupBy(*_CURVE_KEYS)
        .agg(
            F.max("at_risk").alias("cases"),
            F.sum("censored").alias("open_cases"),
            time_to_incidence("reached_share", "seconds", 0.5).alias("median_seconds"),
            F.array(*horizon_shares).alias("readings"),
        )
        .select("*", F.inline("readings"))
        .select(
            *(*_CURVE_KEYS, "horizon_hours", "cases", "open_cases"),
            *[mark_ratio(name, name) for name in _SHARE_COLUMNS],
            "median_seconds",
        )
    )


def pace_alerts(
    waits: DataFrame, baseline_days: int = 28, threshold: float = ALERT_Z_SCORE
) -> DataFrame:
    """Flag start dates and target stages that are SLOW or FAST relative to a trailing baseline.

    `pace` is the number of cases that `reached` the stage divided by the number `expected` given
    their time at risk. Open cases are included, so a slowdown is detected on its first day, before
    any delayed case completes and affects the median.
    """
    is_reached = F.col("ending") == REACHED
    z_score = F.col("z_score")
    alert = first_matching_name(
        {"FAST": z_score > threshold, "SLOW": z_score < -threshold}, "NONE"
    )
    return (
        expected_event_counts(
            waits, ["stage"], "start_date", "seconds", is_reached, baseline_days
        )
        .withColumnRenamed("ended", "reached")
        .withColumn("pace", safe_ratio("reached", "expected"))
        .withColumn(
            "z_score",
            safe_ratio(F.col("reached") - F.col("expected"), F.sqrt("expected")),
        )
        .withColumn("alert", alert)
    )


def run_wait_curves(
    tables: Tables,
    out: str,
    as_of: datetime,
    horizon_hours: Sequence[int] = HORIZON_HOURS,
) -> dict[str, DataFrame]:
    """Write the `curves`, `horizons` and `pace_alerts` snapshots and return them by name."""
    output_dir = f"{out}/{as_of:%Y%m%dT%H%M%S}"
    with cached(stage_waits(tables["process_event"], as_of).drop("case_id")) as waits:
        outputs = {"curves": wait_curves(waits), "pace_alerts": pace_alerts(waits)}
        snapshots = write_snapshots(outputs, output_dir)
    horizons = evaluate_curves_at_horizons(snapshots["curves"], horizon_hours)
    return snapshots | write_snapshots({"horizons": horizons}, output_dir)
