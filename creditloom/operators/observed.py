"""Data quality metrics and control totals collected in the same pass that writes the rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from creditloom.functions.numbers import MONEY_TOTAL, money_sum, ratio


def rule_failures(rule_names: Collection[str]) -> dict[str, Column]:
    """Map each `validate_records` rule to a predicate that is true for rows that failed it."""
    return {name: F.array_contains("failed_rules", name) for name in rule_names}


def write_with_control_totals(
    rows: DataFrame,
    write: Callable[[DataFrame], object],
    controls: Mapping[str, Column],
    amount_col: str = "amount",
) -> DataFrame:
    """Call `write` on the rows and return one summary row per `control`, a named row predicate.

    Each summary has the total row count and amount (`checked`, `checked_amount`), the matching row
    count and amount (`found`, `found_amount`), and the `share` of rows that match. The metrics need
    no extra scan or shuffle, and describe what was written even if the source has since changed.

    `write` must not shuffle. Spark counts a result task once however often it is retried, but
    counts an upstream task again when its output is lost with an executor.
    """
    conditions = [F.lit(True), *controls.values()]
    metrics = [
        m
        for cond in conditions
        for m in (F.count_if(cond), money_sum(amount_col, cond))
    ]
    observation = Observation()
    write(rows.observe(observation, *[m.alias(str(i)) for i, m in enumerate(metrics)]))
    metric_values = list(observation.get.values())

    def build_metric_cols(name: str, index: int) -> list[Column]:
        count, total = map(F.lit, metric_values[2 * index : 2 * index + 2])
        return [
            count.cast("bigint").alias(name),
            total.cast(MONEY_TOTAL).alias(f"{name}_amount"),
        ]

    summaries = [
        F.struct(
            F.lit(name).alias("control"),
            *build_metric_cols("checked", 0),
            *build_metric_cols("found", index),
        )
        for index, name in enumerate(controls, start=1)
    ]
    report = rows.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*summaries))
    )
    return report.select("*", ratio("share", "found", "checked"))
