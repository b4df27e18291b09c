"""Build and publish process monitoring reports from the event log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.domain import APPLY, STAGES
from creditloom.functions.columns import ColumnOrName
from creditloom.operators.filters import on_days
from creditloom.operators.joins import semi_join
from creditloom.plans.process import stages
from creditloom.runtime import cached, materialize
from creditloom.scope import Scope
from creditloom.sources.bundle import write_snapshots
from creditloom.sources.tables import Tables
from creditloom.sources.workbook import Worksheet, export_workbooks, read_lines

MAX_WAIT = timedelta(hours=48)


def run_process_monitor(
    tables: Tables, out: str, as_of: datetime, max_wait: timedelta = MAX_WAIT
) -> dict[str, DataFrame]:
    """Publish `funnel`, `stage_durations` and `stuck_cases` snapshots; return them by name.

    Each `as_of` is written to its own directory, and a rerun overwrites its sheets.
    """
    events = stages.filter_events_as_of(tables["process_event"], as_of)
    with cached(stages.stage_times(events)) as cases:
        sheets = {
            "funnel": stages.funnel(cases),
            "stage_durations": stages.stage_durations(cases),
            "stuck_cases": stages.stuck_cases(cases, events, as_of, max_wait),
        }
        return write_snapshots(sheets, f"{out}/{as_of:%Y%m%dT%H%M%S}")


def stage_times_in_scope(events: DataFrame, scope: Scope) -> DataFrame:
    """Return `stage_times` for cases with an APPLY on the scope's days, without shuffling others."""
    if scope.days is not None:
        apply_events = events.filter(
            (F.col("stage") == APPLY) & on_days("ts", scope.days)
        )
        events = semi_join(
            events, materialize(apply_events.select("case_id").distinct(), "new-cases")
        )
    return stages.stage_times(events)


def run_process_workbooks(
    tables: Tables,
    out: str,
    as_of: datetime,
    max_wait: timedelta = MAX_WAIT,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write one workbook per case entry date in `days`, then read back and return the rows.

    The sheets include stages with no cases. They contain the `funnel`, the median `times` to reach
    each stage after the first, and the number of cases `stuck` at each stage before the last.
    """
    scope = Scope(days)
    join_keys = ["entry_date", "stage"]
    events = stages.filter_events_as_of(tables["process_event"], as_of)
    with cached(stage_times_in_scope(events, scope)) as cases:
        stuck_counts = (
            stages.find_overdue_cases(cases, as_of, max_wait)
            .groupBy(*join_keys)
            .count()
        )
        metrics = stages.funnel(cases).join(
            stages.median_waits(cases), join_keys, "left"
        )
        metrics = scope.select(
            metrics.join(stuck_counts, join_keys, "left").fillna(0, "count"),
            "entry_date",
        )
        metrics = materialize(metrics, "process-lines")

    def build_sheet(
        name: str, stage_names: Sequence[str], *columns: ColumnOrName
    ) -> Worksheet:
        df = metrics.filter(F.col("stage").isin(*stage_names)).select(
            *join_keys, *columns
        )
        return Worksheet(
            name, df, [F.array_position(F.lit(list(stage_names)), F.col("stage"))]
        )

    sheets = [
        build_sheet("funnel", STAGES, "cases", "overall_rate"),
        build_sheet("times", STAGES[1:], "cases", "median_seconds"),
        build_sheet("stuck", STAGES[:-1], F.col("count").alias("cases")),
    ]
    export_workbooks(sheets, ["entry_date"], out, replacing=scope.covers("entry_date"))
    return scope.select(read_lines(sheets, ["entry_date"], out), "entry_date")
