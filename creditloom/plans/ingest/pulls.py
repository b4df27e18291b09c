"""Nightly pulls: deduplicate to each record's latest version, clean it, then store or quarantine it.

Deduplication happens before validation, so a record whose latest version is invalid is quarantined
for review instead of silently falling back to a stale version.

A run rebuilds the dates in its scope from the full pull history. When a new version moves a stored
record into or out of those dates or products, the scope is expanded to cover both locations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.columns import first_matching_name, holds
from creditloom.operators.cleaning import (
    Rules,
    filter_quarantined_rows,
    filter_valid_rows,
    validate_records,
)
from creditloom.operators.joins import lookup_join, semi_join
from creditloom.operators.rows import diff_rows, union_by_name
from creditloom.plans.ingest.feeds import (
    APPLICATIONS,
    DRAWDOWNS,
    Feed,
    VersionCachingTables,
    expand_scope_for_moved_records,
)
from creditloom.plans.ingest.records import (
    application_rules,
    clean_applications,
    clean_drawdowns,
    drawdown_rules,
    get_latest_versions,
)
from creditloom.runtime import cached, materialize, run_concurrently
from creditloom.scope import FULL_SCOPE, Scope
from creditloom.sources.bundle import write_snapshots
from creditloom.sources.daily_table import DailyTable
from creditloom.sources.tables import Tables

STORED, DELETED = "STORED", "DELETED"

# Maps the first validation rule that a drawdown fails to its outcome.
OUTCOME_OF_RULE = {
    "application_known": "UNKNOWN_APPLICATION",
    "status_present": "NO_STATUS",
    "amount_positive": "BAD_AMOUNT",
    "date_valid": "BAD_DATE",
}


@dataclass(frozen=True)
class RecordStore:
    """Target tables for the pulls. Each record is in exactly one of its feed's tables."""

    applications: DailyTable
    quarantined_applications: DailyTable
    drawdowns: DailyTable
    quarantined_drawdowns: DailyTable
    voided_drawdowns: DailyTable

    @classmethod
    def at(cls, spark: SparkSession, base_path: str) -> RecordStore:
        """Return the store rooted at `base_path`."""
        return cls(
            DailyTable(spark, f"{base_path}/applications", "biz_date"),
            DailyTable(spark, f"{base_path}/quarantined_applications", "biz_date"),
            DailyTable(spark, f"{base_path}/drawdowns", "draw_date"),
            DailyTable(spark, f"{base_path}/quarantined_drawdowns", "draw_date"),
            DailyTable(spark, f"{base_path}/voided_drawdowns", "draw_date"),
        )

    def all_applications(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return the union of stored and quarantined applications."""
        return union_by_name(
            [self.applications.read(scope), self.quarantined_applications.read(scope)]
        )

    def all_drawdowns(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return the union of stored, quarantined and voided drawdowns with their `outcome`."""
        return union_by_name(
            [
                self.drawdowns.read(scope).withColumn("outcome", F.lit(STORED)),
                self.quarantined_drawdowns.read(scope),
                self.voided_drawdowns.read(scope),
            ]
        )

    def holdings(self, feed: Feed) -> DataFrame | None:
        """Return the union of a feed's target tables, or None if any does not exist yet."""
        targets = (self.applications, self.quarantined_applications)
        if feed is DRAWDOWNS:
            targets = (
                self.drawdowns,
                self.quarantined_drawdowns,
                self.voided_drawdowns,
            )
        all_exist = all(table.exists() for table in targets)
        return union_by_name(table.read() for table in targets) if all_exist else None

    def scope_to_rebuild(
        self, feed: Feed, tables: VersionCachingTables, scope: Scope
    ) -> Scope:
        """Expand `scope` with the dates and products that its records have moved from or to."""
        stored = None if scope.is_everything else self.holdings(feed)
        return (
            scope
            if stored is None
            else expand_scope_for_moved_records(feed, tables, stored, scope)
        )

    def with_releases(self, tables: Tables, scope: Scope) -> Scope:
        """Expand `scope` to cover quarantined drawdowns whose application has since arrived."""
        if scope.is_everything or not self.quarantined_drawdowns.exists():
            return scope
        is_orphan = F.col("outcome") == OUTCOME_OF_RULE["application_known"]
        orphans = self.quarantined_drawdowns.read().filter(is_orphan)
        missing_ids = materialize(
            orphans.select("application_id").distinct(), "awaited"
        )
        arrived_ids = materialize(
            semi_join(_application_ids(tables), missing_ids), "arrived"
        )
        return scope.including(semi_join(orphans, arrived_ids), "draw_date")

    def changed_drawdowns(self, latest: DataFrame, scope: Scope) -> DataFrame:
        """Return the versions added or removed if `latest` replaced the drawdowns in `scope`.

        Values are compared too, since a corrected extract may reuse a `load_id`.
        """
        stored = self.all_drawdowns(scope).withColumn(
            "deleted", F.col("outcome") == DELETED
        )
        diff_cols = (
            "drawdown_id",
            "load_id",
            "application_id",
            "status",
            "amount",
            "draw_date",
        )
        sides = [
            df.select(*diff_cols, holds("deleted").alias("void"))
            for df in (stored, latest)
        ]
        return diff_rows(*sides)


def valid_drawdowns(versions: DataFrame) -> DataFrame:
    """Clean the latest raw version of each drawdown and drop voided or invalid records."""
    active = clean_drawdowns(get_latest_versions(versions, "drawdown_id")).filter(
        ~holds("deleted")
    )
    return filter_valid_rows(validate_records(active, drawdown_rules()))


def run_credit_pull(tables: Tables, out: str, scope: Scope = FULL_SCOPE) -> RecordStore:
    """Store valid applications by business date and quarantine the rest with their raw values."""
    store = RecordStore.at(tables[APPLICATIONS.table].sparkSession, out)
    sources = VersionCachingTables(tables)
    store_applications(
        sources, store, store.scope_to_rebuild(APPLICATIONS, sources, scope)
    )
    return store


def run_drawdown_pull(
    tables: Tables, out: str, scope: Scope = FULL_SCOPE
) -> RecordStore:
    """Write valid, quarantined and voided drawdowns to separate tables by draw date.

    A drawdown quarantined for an unknown application is reprocessed once the application arrives.
    """
    store = RecordStore.at(tables[DRAWDOWNS.table].sparkSession, out)
    sources = VersionCachingTables(tables)
    scope = store.with_releases(tables, scope)
    store_drawdowns(sources, store, store.scope_to_rebuild(DRAWDOWNS, sources, scope))
    return store


def store_applications(
    tables: VersionCachingTables, store: RecordStore, scope: Scope
) -> None:
    """Overwrite the stored and quarantined applications within `scope` only."""
    validated = validate_records(
        tables.versions(APPLICATIONS, scope).newest(), application_rules()
    )
    with cached(validated):
        run_concurrently(
            validated.sparkSession,
            partial(store.applications.replace, filter_valid_rows(validated), scope),
            partial(
                store.quarantined_applications.replace,
                filter_quarantined_rows(validated),
                scope,
            ),
        )


def _application_ids(tables: Tables) -> DataFrame:
    sources = (tables["credit_application"], tables["raw_application"])
    return union_by_name(source.select("application_id") for source in sources)


def _flag_known_applications(
    drawdowns: DataFrame, tables: VersionCachingTables, scope: Scope
) -> DataFrame:
    """Add `is_known`, true if the application is stored or has been pulled."""
    ids = _application_ids(tables)
    versions = tables.versions(DRAWDOWNS, scope).rows
    if not scope.is_everything:
        ids = materialize(
            semi_join(ids, versions.select("application_id").distinct()), "known"
        )
    known_ids = ids.distinct().withColumn("is_known", F.lit(True))
    return lookup_join(
        drawdowns, known_ids, ["application_id"], ["drawdown_id"], sample_from=versions
    )


def store_drawdowns(
    tables: VersionCachingTables,
    store: RecordStore,
    scope: Scope,
    check_applications: bool = True,
) -> None:
    """Overwrite the stored, quarantined and voided drawdowns within `scope` only.

    With `check_applications`, a drawdown also fails validation if its `application_id` is unknown.
    """
    drawdowns, rules = tables.versions(DRAWDOWNS, scope).newest(), drawdown_rules()
    if check_applications:
        drawdowns = _flag_known_applications(drawdowns, tables, scope)
        rules = {"application_known": F.col("is_known"), **rules}
    failures = {OUTCOME_OF_RULE[name]: ~holds(rule) for name, rule in rules.items()}
    routed = (
        validate_records(drawdowns, rules)
        .withColumn(
            "outcome",
            first_matching_name({DELETED: F.col("deleted"), **failures}, STORED),
        )
        .drop("is_known", "is_valid", "deleted")
    )
    outcome = F.col("outcome")
    valid = routed.filter(outcome == STORED).drop("raw", "failed_rules", "outcome")
    quarantined = routed.filter(~outcome.isin(STORED, DELETED))
    with cached(routed):
        run_concurrently(
            routed.sparkSession,
            partial(store.drawdowns.replace, valid, scope),
            partial(store.quarantined_drawdowns.replace, quarantined, scope),
            partial(
                store.voided_drawdowns.replace, routed.filter(outcome == DELETED), scope
            ),
        )


def run_validation(tables: Tables, out: str, rules: Rules | None = None) -> DataFrame:
    """Validate all raw application rows and write them to the `valid` and `quarantine` tables.

    Every version is validated after dropping exact duplicates. Reads both tables back and returns
    their union, with `failed_rules` and `is_valid`.
    """
    cleaned = clean_applications(tables["raw_application"].distinct())
    validated = validate_records(
        cleaned, application_rules() if rules is None else rules
    )
    with cached(validated):
        snapshots = write_snapshots(
            {
                "valid": filter_valid_rows(validated),
                "quarantine": filter_quarantined_rows(validated),
            },
            out,
        )
    failed_rules = F.coalesce("failed_rules", F.array())
    return union_by_name(snapshots.values()).withColumns(
        {"failed_rules": failed_rules, "is_valid": F.size(failed_rules) == 0}
    )
