"""Compute when each case reached each stage of a strictly ordered funnel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.columns import all_present
from creditloom.operators.skew import HotKeys, find_hot_keys


def compute_stage_times(
    events: DataFrame,
    case_col: str,
    time_col: str,
    stages: Mapping[str, Column],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per case with one time column per stage, null if the stage was not reached.

    `stages` maps each output column, in funnel order, to a predicate on events. A case reaches a
    stage at the earliest matching event at or after the time it reached the previous stage, so a
    missed stage blocks all later ones. `extra_aggs` are additional aggregates over the case's
    events. Events with a null case or time are ignored. Events for hot keys are materialized once,
    so pass only the required columns.
    """
    events = events.filter(all_present(case_col, time_col))
    stage_aggs: dict[str, Column] = {}
    reached_previous = F.lit(True)
    for name, is_stage in stages.items():
        stage_aggs[name] = F.min(F.when(is_stage & reached_previous, F.col(time_col)))
        reached_previous = F.col(time_col) >= F.col(name)
    last_stage, last_stage_agg = stage_aggs.popitem()

    def aggregate_by_case(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        with_times = (
            _add_stage_times_by_broadcast if hot_keys else _add_stage_times_by_window
        )(df, case_col, stage_aggs)
        return with_times.groupBy(case_col, *stage_aggs).agg(
            last_stage_agg.alias(last_stage), *extra_aggs
        )

    return find_hot_keys(events, [case_col]).apart(
        events, aggregate_by_case, store_hot_rows=True
    )


def _add_stage_times_by_window(
    events: DataFrame, case_col: str, stage_aggs: Mapping[str, Column]
) -> DataFrame:
    """Add each case's stage times to its events using window functions and a single shuffle."""
    for name, stage_agg in stage_aggs.items():
        events = events.withColumn(name, stage_agg.over(Window.partitionBy(case_col)))
    return events


def _add_stage_times_by_broadcast(
    events: DataFrame, case_col: str, stage_aggs: Mapping[str, Column]
) -> DataFrame:
    """Add stage times for hot keys using map-side aggregation, without shuffling their events.

    Each broadcast holds one row per hot key, and `find_hot_keys` bounds the number of hot keys.
    """
    with_times, previous_stages = events, []
    for name, stage_agg in stage_aggs.items():
        stage_times = with_times.groupBy(case_col, *previous_stages).agg(
            stage_agg.alias(name)
        )
        with_times = events.join(F.broadcast(stage_times), case_col)
        previous_stages = [*previous_stages, name]
    return with_times
