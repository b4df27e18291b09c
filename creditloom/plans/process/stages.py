"""Track each case through the strictly ordered stages and build the process monitoring reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.domain import CLOSE, ERROR, STAGES
from creditloom.functions.columns import all_present
from creditloom.functions.dates import day_of, elapsed, timestamp_ntz_literal
from creditloom.functions.numbers import ratio
from creditloom.operators.aggregates import exact_quantiles
from creditloom.operators.calendar import (
    explode_count_movements,
    calendar_days_subquery,
    create_series_keys,
    roll_forward,
)
from creditloom.operators.funnel import compute_stage_times


def _time_column(stage: str) -> str:
    return f"{stage.lower()}_ts"


def _reached_at(stage: str) -> Column:
    return F.col(_time_column(stage))


def filter_events_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Keep events at or before `as_of` so that point-in-time reports are reproducible."""
    return events.filter(F.col("ts") <= timestamp_ntz_literal(as_of))


def stage_times(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Return one row per case with each `<stage>_ts`, `stages_reached` and earliest `closed_at`."""
    stage = F.col("stage")
    closed_at = F.min(F.when(stage == CLOSE, F.col("ts"))).alias("closed_at")
    conditions = {_time_column(name): stage == name for name in stages}
    event_log = events.select("case_id", "stage", "ts")
    cases = compute_stage_times(event_log, "case_id", "ts", conditions, [closed_at])
    stages_reached = sum(_reached_at(name).isNotNull().cast("int") for name in stages)
    return cases.withColumn("stages_reached", stages_reached)


def funnel(cases: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Compute case counts and conversion rates per entry date and stage, including zero counts."""
    counts = [F.count(_time_column(stage)) for stage in stages]
    steps = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(index + 1).alias("stage_no"),
            counts[index].alias("cases"),
            (counts[index - 1] if index else F.lit(None)).alias("before"),
        )
        for index, stage in enumerate(stages)
    ]
    return (
        cases.filter(_reached_at(stages[0]).isNotNull())
        .groupBy(_entry_date(stages))
        .agg(counts[0].alias("entered"), F.array(*steps).alias("steps"))
        .select("entry_date", "entered", F.inline("steps"))
        .select(
            "entry_date",
            "stage",
            "stage_no",
            "cases",
            ratio("step_rate", "cases", "before"),
            ratio("overall_rate", "cases", "entered"),
        )
    )


def _entry_date(stages: Sequence[str]) -> Column:
    return day_of(_reached_at(stages[0])).alias("entry_date")


def _stage_intervals(cases: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Return one row per case and non-final stage reached, with `reached_at` and `moved_on_at`."""
    intervals = [
        F.struct(
            F.lit(stage).alias("stage"),
            _reached_at(stage).alias("reached_at"),
            F.lit(next_stage).alias("next_stage"),
            _reached_at(next_stage).alias("moved_on_at"),
        )
        for stage, next_stage in pairwise(stages)
    ]
    exploded = cases.select(
        "case_id", _entry_date(stages), "closed_at", F.inline(F.array(*intervals))
    )
    return exploded.filter(F.col("reached_at").isNotNull())


def stage_durations(cases: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum wait per stage and date reached."""
    waits = _stage_intervals(cases, stages).select(
        day_of("moved_on_at").alias("reached_date"),
        F.col("next_stage").alias("stage"),
        elapsed("reached_at", "moved_on_at").alias("seconds"),
    )
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    wait_stats = exact_quantiles(waits, ["reached_date", "stage"], "seconds", quantiles)
    return wait_stats.withColumnsRenamed(
        {"observations": "cases", "largest": "max_seconds"}
    )


def median_waits(cases: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Compute the exact median wait per entry date for each stage reached after the first."""
    waits = _stage_intervals(cases, stages).select(
        "entry_date",
        F.col("next_stage").alias("stage"),
        elapsed("reached_at", "moved_on_at").alias("seconds"),
    )
    medians = exact_quantiles(
        waits, ["entry_date", "stage"], "seconds", {"median_seconds": 0.5}
    )
    return medians.drop("observations", "largest")


def find_overdue_cases(
    cases: DataFrame,
    as_of: datetime,
    max_wait: timedelta,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Return the open cases whose wait at their current stage exceeds `max_wait` at `as_of`."""
    waiting_seconds = elapsed("reached_at", timestamp_ntz_literal(as_of)).alias(
        "waiting_seconds"
    )
    return (
        _stage_intervals(cases, stages)
        .filter(F.col("moved_on_at").isNull() & F.col("closed_at").isNull())
        .select("case_id", "entry_date", "stage", "reached_at", waiting_seconds)
        .filter(F.col("waiting_seconds") > max_wait.total_seconds())
    )


def stuck_cases(
    cases: DataFrame,
    events: DataFrame,
    as_of: datetime,
    max_wait: timedelta,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Return the cases from `find_overdue_cases` with their distinct error count in `errors`.

    Retries and errors do not reset the wait time.
    """
    error_counts = (
        events.filter(F.col("stage") == ERROR)
        .groupBy("case_id")
        .agg(F.count_distinct("event_id").alias("errors"))
    )
    overdue = find_overdue_cases(cases, as_of, max_wait, stages).drop("entry_date")
    return overdue.join(error_counts, "case_id", "left").fillna({"errors": 0})


def backlog_daily(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Count arrivals (`arrived`) and end-of-day backlog (`waiting`) per calendar day and stage."""
    ended_at = F.least("moved_on_at", "closed_at")
    # A case closed before reaching this stage enters and exits it on the same day.
    exited_at = F.when(ended_at.isNotNull(), F.greatest(ended_at, "reached_at"))
    movements = explode_count_movements(
        {"arrived": day_of("reached_at"), "left": day_of(exited_at)}
    )
    return roll_forward(
        _stage_intervals(stage_times(events, stages), stages).select(
            "stage", movements
        ),
        create_series_keys(events.sparkSession, "stage", stages[:-1]),
        calendar_days_subquery(events.filter(all_present("case_id")), day_of("ts")),
        {"waiting": F.col("arrived") - F.col("left")},
    ).drop("left")
