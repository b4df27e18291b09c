"""Update the nightly report incrementally from a `ChangeFeed` instead of rebuilding from raw pulls.

Each run refreshes the dates of added or removed applications, of added or removed drawdowns, and
of the applications that those drawdowns reference or previously referenced. These dates are found
through indexes, and no other date is read. An application's payouts are stored as one net delta per
run, so a pooled credit line with nightly drawdowns never needs its drawdown history rescanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.domain import is_paid_out
from creditloom.functions.numbers import money_sum
from creditloom.operators.rows import union_by_name, union_sources
from creditloom.plans.ingest.change_feed import ChangeFeed
from creditloom.plans.ingest.feeds import APPLICATIONS, DRAWDOWNS, Feed
from creditloom.plans.ingest.pulls import STORED
from creditloom.plans.reports.nightly import WORKBOOK_TABS, build_nightly_sheets
from creditloom.runtime import materialize
from creditloom.scope import Scope, Span
from creditloom.sources.bundle import export_daily_workbooks, write_report_bundle
from creditloom.sources.daily_table import DailyTable
from creditloom.sources.journal import Journal
from creditloom.sources.key_index import IDS_PER_BLOCK, KeyIndex
from creditloom.sources.tables import Tables


class IncrementalReport:
    """Maintain the same sheets as a full `NightlyRun` over all pulls, with optional `workbooks`."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        workbooks: bool = False,
        block_ids: int = IDS_PER_BLOCK,
    ):
        self._spark, self._workbooks = spark, workbooks
        self.report_folder = f"{out}/report"
        self.records = ChangeFeed(spark, f"{out}/records", block_ids)
        self._payouts = KeyIndex(
            spark, f"{out}/payout_changes", APPLICATIONS.key, block_ids
        )
        self._published = Journal(spark, f"{out}/published")

    def run(self, tables: Tables, span: Span) -> Scope:
        """Apply the pulls in `span`, publish pending runs, and return the overwritten dates.

        Rerunning a completed span is a no-op; rerunning an interrupted span resumes it.
        """
        self.records.apply(tables, span)
        pending_runs = self.records.runs()[len(self._published.steps()) :]
        scope = self._publish(pending_runs) if pending_runs else Scope(days=[])
        for run in pending_runs:
            self._published.record(run)
        return scope

    def conversion(self) -> DataFrame:
        """Read the published conversion sheet for all dates."""
        return DailyTable.open(self._spark, f"{self.report_folder}/conversion").read()

    def _publish(self, runs: Sequence[str]) -> Scope:
        applications = self.records.applications
        key = APPLICATIONS.key
        drawdown_changes = self._came_or_went(runs, DRAWDOWNS)
        sign = F.col("sign")
        payout_changes = materialize(
            drawdown_changes.filter(is_paid_out())
            .groupBy(key, "run")
            .agg(
                F.sum(sign).alias("draws"),
                money_sum(sign * F.col("amount")).alias("amount"),
            ),
            "payout-changes",
        )
        self._payouts.add(payout_changes)
        affected_dates = (
            self._came_or_went(runs, APPLICATIONS).select("biz_date"),
            applications.current(payout_changes)
            .filter(F.col("state") == STORED)
            .select("biz_date"),
            drawdown_changes.select(F.col("draw_date").alias("biz_date")),
        )
        scope = Scope(
            union_by_name(affected_dates).agg(F.collect_set("biz_date")).first()[0]
        )

        credit = applications.stored.read(scope)
        drawdowns = self.records.drawdowns.stored.read(scope)
        sheets = build_nightly_sheets(credit, self._with_payouts(credit), drawdowns)
        write_report_bundle(sheets, self.report_folder, scope)
        if self._workbooks:
            export_daily_workbooks(
                self._spark, self.report_folder, WORKBOOK_TABS, scope
            )
        return scope

    def _came_or_went(self, runs: Sequence[str], feed: Feed) -> DataFrame:
        """Return the valid record versions that each `run` added (`sign` 1) or removed (-1)."""
        changes = union_sources(
            {run: self.records.moves(run, feed) for run in runs}, "run"
        )
        added = changes.withColumn("sign", F.lit(1))
        removed = changes.select("run", "previous.*", F.lit(-1).alias("sign"))
        return union_by_name([added, removed]).filter(F.col("state") == STORED)

    def _with_payouts(self, credit: DataFrame) -> DataFrame:
        """Add `draws` and `drawn_amount`, deduplicating changes written again by a resumed run."""
        payouts = (
            self._payouts.find(credit)
            .distinct()
            .groupBy(APPLICATIONS.key)
            .agg(
                F.sum("draws").alias("draws"), money_sum("amount").alias("drawn_amount")
            )
        )
        return credit.join(payouts, APPLICATIONS.key, "left")
