"""Forecast the outcomes of open cases, conditional on their elapsed wait time.

A list of stuck cases does not show which to prioritize, and the backlog does not show how many
payouts to expect. A case that has waited a month is far less likely to advance than a new one;
the cumulative incidence curves of all cases to date quantify the difference.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.domain import STAGES
from creditloom.functions.numbers import mark_ratio
from creditloom.operators.joins import lookup_join
from creditloom.operators.survival import cumulative_incidence, conditional_incidence
from creditloom.plans.process.waits import CLOSED, OPEN, REACHED, stage_waits
from creditloom.runtime import materialize
from creditloom.sources.bundle import write_snapshots
from creditloom.sources.tables import Tables

OUTLOOK_HORIZON = timedelta(hours=24)


def open_case_outlook(
    waits: DataFrame,
    horizon: timedelta = OUTLOOK_HORIZON,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Return each open case with its wait in whole `minutes` and its outcome probabilities.

    `waits` is the materialized output of `stage_waits`. `pass_soon` and `pass_ever` are the
    probabilities of reaching the next stage within `horizon` and eventually. `finish` is the
    probability of reaching the final stage, assuming overall pass rates apply at later stages.
    A wait longer than every successful wait has probability zero. Each curve has at most one row
    per minute, regardless of the number of cases.
    """
    minute_waits = waits.withColumn(
        "minutes", F.call_function("div", "seconds", F.lit(60))
    )
    outcomes = {
        "reached": F.col("ending") == REACHED,
        "closed": F.col("ending") == CLOSED,
    }
    curves = materialize(
        cumulative_incidence(minute_waits, ["stage"], "minutes", outcomes), "curves"
    )

    pass_rates = dict(curves.groupBy("stage").agg(F.max("reached_share")).collect())
    downstream_rates = [
        math.prod(
            (pass_rates.get(name, 0.0) for name in stages[index + 1 :]), start=1.0
        )
        for index in range(len(stages))
    ]
    downstream_pass_rate = F.map_from_arrays(
        F.lit(list(stages)), F.lit(downstream_rates)
    )[F.col("stage")]
    horizons = {"pass_soon": horizon // timedelta(minutes=1), "pass_ever": None}
    probability_cols = [
        mark_ratio(
            conditional_incidence(
                "reached", outcomes, ["stage"], "minutes", horizon_minutes
            ),
            name,
        )
        for name, horizon_minutes in horizons.items()
    ]
    probabilities = curves.select(
        "stage", "minutes", "censored", *probability_cols
    ).filter(F.col("censored") > 0)
    probabilities = materialize(probabilities.drop("censored"), "chances")
    open_waits = minute_waits.filter(F.col("ending") == OPEN)
    return lookup_join(
        open_waits, probabilities, ["stage", "minutes"], ["case_id"]
    ).select(
        *("case_id", "stage", "start_date", "minutes", *horizons),
        mark_ratio(
            F.least(F.col("pass_ever") * downstream_pass_rate, F.lit(1.0)), "finish"
        ),
    )


def expected_flow(outlook: DataFrame) -> DataFrame:
    """Count `open_cases` per pending stage, with the number expected to pass soon and to finish.

    The standard deviation of each estimate assumes that cases are independent.
    """
    aggregations = []
    for name in ("pass_soon", "finish"):
        stddev = F.sqrt(F.sum(F.col(name) * (1 - F.col(name))))
        aggregations += [
            F.sum(name).alias(f"{name}_cases"),
            stddev.alias(f"{name}_deviation"),
        ]
    return outlook.groupBy("stage").agg(F.count("*").alias("open_cases"), *aggregations)


def run_case_outlook(
    tables: Tables, out: str, as_of: datetime, horizon: timedelta = OUTLOOK_HORIZON
) -> dict[str, DataFrame]:
    """Publish snapshots of the per-case `outlook` and per-stage `expected_flow` at `as_of`."""
    snapshot_dir = f"{out}/{as_of:%Y%m%dT%H%M%S}"
    waits = materialize(stage_waits(tables["process_event"], as_of), "waits")
    snapshots = write_snapshots(
        {"outlook": open_case_outlook(waits, horizon)}, snapshot_dir
    )
    return snapshots | write_snapshots(
        {"expected_flow": expected_flow(snapshots["outlook"])}, snapshot_dir
    )
