"""Process mining on the event log: stage transitions, including loops and skips, and retry storms."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.domain import ERROR
from creditloom.functions.columns import all_present
from creditloom.functions.dates import elapsed
from creditloom.functions.numbers import ratio, safe_ratio
from creditloom.operators.sequences import look_ahead, nearest, number_runs
from creditloom.operators.skew import HotKeys, find_hot_keys

CASE = ["case_id"]
EVENT_ORDER = ["ts", "event_id"]


def _transitions_per_case(delivered: DataFrame, hot: HotKeys) -> DataFrame:
    aggregations = {"next": nearest(F.struct("stage", "ts"))}
    return (
        look_ahead(delivered.distinct(), CASE, EVENT_ORDER, aggregations, hot)
        .groupBy(
            *CASE,
            F.col("stage").alias("from_stage"),
            F.col("next.stage").alias("to_stage"),
        )
        .agg(
            F.count("*").alias("steps"),
            F.sum(elapsed("ts", "next.ts")).alias("seconds"),
        )
    )


def stage_transitions(events: DataFrame) -> DataFrame:
    """Compute the frequency, case count and mean duration of each direct stage transition.

    A case's last event has a null `to_stage`. Redelivered events are deduplicated.
    """
    valid_events = events.filter(all_present(*CASE, "ts", "stage")).select(
        *CASE, *EVENT_ORDER, "stage"
    )
    hot_keys = find_hot_keys(valid_events, CASE, EVENT_ORDER)
    per_case = hot_keys.apart(valid_events, _transitions_per_case, store_hot_rows=True)
    transitions = F.sum("steps")
    return per_case.groupBy("from_stage", "to_stage").agg(
        transitions.alias("transitions"),
        F.count("*").alias("cases"),
        ratio(
            "share",
            transitions,
            F.sum(transitions).over(Window.partitionBy("from_stage")),
        ),
        safe_ratio(F.sum("seconds"), transitions).alias("mean_seconds"),
    )


def error_bursts(
    events: DataFrame, max_gap: timedelta = timedelta(seconds=300), min_errors: int = 3
) -> DataFrame:
    """Find bursts of at least `min_errors` errors per case, each within `max_gap` of the previous."""

    def exceeds_max_gap(previous_ts: Column, ts: Column) -> Column:
        return ts > previous_ts + F.lit(max_gap)

    def sessionize_errors(delivered: DataFrame, hot: HotKeys) -> DataFrame:
        return (
            number_runs(
                delivered.distinct(), CASE, EVENT_ORDER, "ts", exceeds_max_gap, hot
            )
            .groupBy(*CASE, "run_no")
            .agg(
                F.min("ts").alias("started_at"),
                F.max("ts").alias("ended_at"),
                F.count("*").alias("errors"),
                F.count_distinct("message").alias("messages"),
            )
        )

    # Messages can be long stack traces, so shuffle the SHA-256 digest instead of the text.
    errors = events.filter((F.col("stage") == ERROR) & all_present(*CASE, "ts")).select(
        *CASE, *EVENT_ORDER, F.unhex(F.sha2("detail", 256)).alias("message")
    )
    bursts = find_hot_keys(errors, CASE, EVENT_ORDER).apart(
        errors, sessionize_errors, store_hot_rows=True
    )
    return bursts.filter(F.col("errors") >= min_errors).drop("run_no")
