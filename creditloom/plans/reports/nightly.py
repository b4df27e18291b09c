"""End-to-end nightly pipeline from raw extracts to the published report, resumable by stage."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import money_sum
from creditloom.operators.joins import semi_join
from creditloom.operators.rows import union_by_name
from creditloom.plans.ingest import pulls
from creditloom.plans.ingest.feeds import (
    APPLICATIONS,
    DRAWDOWNS,
    Feed,
    VersionCachingTables,
)
from creditloom.plans.metrics.conversion import conversion_rates, link_drawdowns
from creditloom.plans.metrics.summaries import credit_summary
from creditloom.plans.reports.payouts import ValidPayoutStore
from creditloom.runtime import materialize, run_concurrently
from creditloom.scope import FULL_SCOPE, Scope
from creditloom.sources.bundle import Sheet, write_report_bundle
from creditloom.sources.daily_table import DailyTable
from creditloom.sources.files import Folder
from creditloom.sources.journal import Journal
from creditloom.sources.tables import Tables

# Sort columns for each tab of the daily workbook.
WORKBOOK_TABS = {
    "conversion": ["product"],
    "credit": ["product"],
    "drawdown": ["product", "status"],
}


class MissingRecordsError(RuntimeError):
    """Raised to block publishing when the record store does not match the raw extracts."""


def build_nightly_sheets(
    applications: DataFrame, linked: DataFrame, drawdowns: DataFrame
) -> list[Sheet]:
    """Build the nightly report sheets; `linked` is the applications joined to their payouts."""
    group_cols = ["biz_date", "product"]
    drawdown_summary = drawdowns.groupBy("draw_date", "product", "status").agg(
        F.count("*").alias("requests"), money_sum("amount").alias("amount")
    )
    return [
        Sheet("conversion", conversion_rates(linked, group_cols), "biz_date"),
        Sheet(
            "credit",
            credit_summary(applications, group_cols),
            "biz_date",
            "approved_amount",
        ),
        Sheet("drawdown", drawdown_summary, "draw_date", "amount"),
    ]


@dataclass(frozen=True)
class NightlyRun:
    """A single run of the nightly pipeline, writing to the `out` directory.

    Rerunning with the same `run_id` and scope resumes at the first incomplete stage. To reprocess
    completed stages, for example after a corrected extract, use a new `run_id`.

    The run also rebuilds and republishes the date partitions that its records have moved from or
    to, and those of applications whose drawdowns it changes. Each raw table is scanned twice, once
    for IDs and once for the matching rows, and again only if a record has moved. Complete an
    interrupted run before starting another.
    """

    spark: SparkSession
    tables: Tables
    out: str
    run_id: str
    scope: Scope = FULL_SCOPE

    @cached_property
    def _pulled_credit(self) -> VersionCachingTables:
        return VersionCachingTables(self.tables)

    @cached_property
    def _pulled_draws(self) -> VersionCachingTables:
        """Raw tables that also cover the drawdowns of applications in the recompute scope.

        Those applications must be stored before this property is accessed.
        """
        if self.scope.is_everything:
            return VersionCachingTables(self.tables)
        applications = self.store.applications.read(self._recounted_scope())
        return VersionCachingTables(self.tables, applications.select("application_id"))

    def _pulled(self, feed: Feed) -> VersionCachingTables:
        return self._pulled_draws if feed is DRAWDOWNS else self._pulled_credit

    @property
    def _payouts(self) -> ValidPayoutStore:
        table = DailyTable(self.spark, f"{self.out}/payouts", "biz_date")
        return ValidPayoutStore(table, self.store.applications)

    @property
    def _records(self) -> str:
        return f"{self.out}/records"

    @property
    def _run_folder(self) -> str:
        scope_digest = hashlib.sha256(repr(self.scope).encode()).hexdigest()[:12]
        return f"{self.out}/runs/{self.run_id}-{scope_digest}"

    @property
    def report_folder(self) -> str:
        """The output directory for the report sheets and their manifest."""
        return f"{self.out}/report"

    @property
    def store(self) -> pulls.RecordStore:
        """The store of cleaned, quarantined and voided records, shared by all runs."""
        return pulls.RecordStore.at(self.spark, self._records)

    def execute(self, stop_after: str | None = None) -> list[str]:
        """Run the pending stages in order, through `stop_after` if given; return their names."""
        stages = {
            "store_applications": self._store_applications,
            "store_drawdowns": self._store_drawdowns,
            "check_completeness": self._check_completeness,
            "publish": self._publish,
        }
        names = list(stages)
        requested_stages = (
            names if stop_after is None else names[: names.index(stop_after) + 1]
        )
        journal = Journal(self.spark, self._run_folder)
        completed_stages = journal.steps()
        pending_stages = [
            name for name in requested_stages if name not in completed_stages
        ]
        for name in pending_stages:
            stages[name]()
            journal.record(name)
        return pending_stages

    def conversion(self) -> DataFrame:
        """Read the published conversion sheet for this run's dates and products."""
        return DailyTable.open(self.spark, f"{self.report_folder}/conversion").read(
            self.scope
        )

    def _remembered(self, name: str, compute_scope: Callable[[], Scope]) -> Scope:
        """Load a checkpointed scope, computing and saving it on first use.

        The scope depends on the store's state before the run, so it must persist across restarts.
        """
        if self.scope.is_everything:
            return self.scope
        folder = Folder(self.spark, self._run_folder)
        if not folder.has(name):
            folder.write_text(
                f"{name}.partial", compute_scope().to_json(), overwrite=True
            )
            folder.move(f"{name}.partial", name)
        return Scope.from_json(folder.read_text(name))

    def _stored_scope(self, feed: Feed) -> Scope:
        def compute_scope() -> Scope:
            return self.store.scope_to_rebuild(feed, self._pulled(feed), self.scope)

        return self._remembered(f"{feed.table}.scope", compute_scope)

    def _recounted_scope(self) -> Scope:
        """Return the scope of applications whose payouts are recomputed from the raw extracts.

        On the initial load, this covers all applications.
        """

        def compute_scope() -> Scope:
            return (
                self._stored_scope(APPLICATIONS)
                if self._payouts.exists()
                else FULL_SCOPE
            )

        return self._remembered("payouts.scope", compute_scope)

    def published_scope(self) -> Scope:
        """Return the dates and products whose sheets this run overwrites. Call after `execute`."""

        def compute_scope() -> Scope:
            store = self.store
            draw_scope = self._stored_scope(DRAWDOWNS)
            rebuild_scope = self._stored_scope(APPLICATIONS) | draw_scope
            if store.holdings(DRAWDOWNS) is None:
                return rebuild_scope
            versions = self._pulled_draws.versions(DRAWDOWNS, draw_scope)
            changed = materialize(
                store.changed_drawdowns(versions.newest(), draw_scope), "changed"
            )
            # An earlier version of a drawdown may have been attributed to a different application.
            history = union_by_name(
                [changed, semi_join(versions.rows, changed.select("drawdown_id"))]
            )
            affected_ids = materialize(
                history.select("application_id").distinct(), "drawn-on"
            )
            affected_applications = semi_join(store.applications.read(), affected_ids)
            return rebuild_scope.including(affected_applications, "biz_date")

        return self._remembered("report.scope", compute_scope)

    def _store_applications(self) -> None:
        pulls.store_applications(
            self._pulled_credit, self.store, self._stored_scope(APPLICATIONS)
        )

    def _store_drawdowns(self) -> None:
        # Checkpoint the report scope first: changes can't be detected after the overwrite.
        self.published_scope()
        # The extract has only new and changed applications, so an unmatched one is not an error.
        scope = self._stored_scope(DRAWDOWNS)
        pulls.store_drawdowns(
            self._pulled_draws, self.store, scope, check_applications=False
        )

    def _check_completeness(self) -> None:
        """Check that every ID in the raw extracts is stored exactly once, at its latest version."""

        def find_mismatches(feed: Feed) -> DataFrame:
            versions = self._pulled(feed).versions(feed, self._stored_scope(feed))
            return versions.out_of_date(self.store.holdings(feed))

        mismatch = union_by_name(
            map(find_mismatches, (APPLICATIONS, DRAWDOWNS))
        ).first()
        if mismatch:
            raise MissingRecordsError(f"the extract and the store disagree: {mismatch}")

    def _publish(self) -> None:
        scope, store = self.published_scope(), self.store
        applications = store.applications.read(scope)
        drawdowns = store.drawdowns.read(scope)

        def publish(related_drawdowns: DataFrame) -> None:
            sheets = build_nightly_sheets(
                applications, link_drawdowns(applications, related_drawdowns), drawdowns
            )
            write_report_bundle(sheets, self.report_folder, scope)

        payouts = self._payouts
        draw_scope = self._stored_scope(DRAWDOWNS)
        if draw_scope.is_everything:
            run_concurrently(
                self.spark,
                partial(payouts.replace, drawdowns),
                partial(publish, drawdowns),
            )
        else:
            # Include valid drawdowns from any date or product, even those this run did not store.
            raw_drawdowns = self._pulled_draws.versions(DRAWDOWNS, draw_scope).rows
            recompute_scope = self._recounted_scope()
            payouts.update(
                scope | recompute_scope, raw_drawdowns, recompute_scope, draw_scope
            )
            publish(payouts.of(scope))
