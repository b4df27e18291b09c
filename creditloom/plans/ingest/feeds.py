"""Determine which record versions a run needs and which dates and products it must rewrite.

The raw tables hold the full pull history. A run scoped to specific dates first scans the id, date
and product columns for ids with a version in scope, then processes only the rows for those ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import differs, holds
from creditloom.operators.filters import extract_daily
from creditloom.operators.joins import lookup_join, semi_join
from creditloom.operators.rows import union_by_name
from creditloom.plans.ingest.records import (
    VERSION_ORDER,
    clean_applications,
    clean_drawdowns,
    get_latest_versions,
)
from creditloom.runtime import materialize
from creditloom.scope import Scope
from creditloom.sources.tables import Tables


@dataclass(frozen=True)
class Feed:
    """A source feed: its raw table, key column, business date column and cleaning function."""

    table: str
    key: str
    day: str
    clean: Callable[[DataFrame], DataFrame]


APPLICATIONS = Feed("raw_application", "application_id", "biz_date", clean_applications)
DRAWDOWNS = Feed("raw_drawdown", "drawdown_id", "draw_date", clean_drawdowns)


class RecordVersions:
    """The full version history of records that have at least one version in `scope`.

    The same scans also include records that ever referenced a key in `related_keys_df`, whose rows
    must be distinct.
    """

    def __init__(
        self,
        feed: Feed,
        tables: Tables,
        scope: Scope,
        related_keys_df: DataFrame | None = None,
    ):
        self._feed = feed
        self._scope = scope
        self._ids = None
        raw_df = tables[feed.table]
        if not scope.is_everything:
            cleaned_df = feed.clean(raw_df)
            is_selected = scope.covers(feed.day)
            if related_keys_df is not None:
                lookup_df = related_keys_df.withColumn("is_related", F.lit(True))
                cleaned_df = lookup_join(
                    cleaned_df,
                    lookup_df,
                    related_keys_df.columns,
                    [feed.key],
                    sample_from=raw_df,
                )
                is_selected |= F.col("is_related")
            ids_df = cleaned_df.filter(is_selected).select(feed.key).distinct()
            self._ids = materialize(ids_df, "wanted-ids")
        self.rows = self._of_these_records(raw_df)

    def _of_these_records(self, rows: DataFrame) -> DataFrame:
        return rows if self._ids is None else semi_join(rows, self._ids)

    def newest(self) -> DataFrame:
        """Return the cleaned latest version of each record, if that version is in scope."""
        feed = self._feed
        return self._scope.select(
            feed.clean(get_latest_versions(self.rows, feed.key)), feed.day
        )

    def out_of_date(self, stored_df: DataFrame) -> DataFrame:
        """Find in-scope records that are missing, duplicated or out of date in `stored_df`.

        Each row has the stored row count (`copies`) and the `load_id`, `day` and `product` of the
        latest (`newest`) and stored (`held`) versions. A record is in scope if either version is.
        """
        feed = self._feed
        version = F.struct(
            *VERSION_ORDER,
            F.col(feed.day).alias("day"),
            "product",
            self._scope.covers(feed.day).alias("is_in_scope"),
        )
        sides = {
            "newest": feed.clean(self.rows),
            "held": self._of_these_records(stored_df),
        }
        return (
            union_by_name(
                df.select(feed.key, version.alias(side)) for side, df in sides.items()
            )
            .groupBy(feed.key)
            .agg(
                F.count("held").alias("copies"),
                *[F.max(side).alias(side) for side in sides],
            )
            .filter(holds("newest.is_in_scope") | holds("held.is_in_scope"))
            .filter((F.col("copies") != 1) | differs("newest.load_id", "held.load_id"))
        )


class VersionCachingTables:
    """Input tables that cache `versions` per feed and scope for reuse across a run's steps.

    `related_keys_df` is passed to `RecordVersions`.
    """

    def __init__(self, tables: Tables, related_keys_df: DataFrame | None = None):
        self._tables = tables
        self._related = related_keys_df
        self._found: dict[tuple[Feed, Scope], RecordVersions] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def versions(self, feed: Feed, scope: Scope) -> RecordVersions:
        """Return the cached record versions for `feed` and `scope`.

        A cache miss costs two scans of the raw table: one for the ids and one for their rows.
        """
        if (feed, scope) not in self._found:
            history = RecordVersions(feed, self._tables, scope, self._related)
            history.rows = (
                history.rows
                if scope.is_everything
                else materialize(history.rows, "versions")
            )
            self._found[feed, scope] = history
        return self._found[feed, scope]


def expand_scope_for_moved_records(
    feed: Feed, tables: VersionCachingTables, stored_df: DataFrame, scope: Scope
) -> Scope:
    """Expand `scope` until no record in `stored_df` has moved into or out of it.

    When a new version changes a record's date or product, rewriting only the old or only the new
    location would lose or duplicate the record.
    """
    while not scope.is_everything:
        moved_df = (
            tables.versions(feed, scope)
            .out_of_date(stored_df)
            .filter(F.col("copies") > 0)
        )
        expanded_scope = scope.including(
            moved_df.select(F.inline(F.array("newest", "held"))), "day"
        )
        if expanded_scope == scope:
            break
        scope = expanded_scope
    return scope


def scope_of_pull(tables: Tables, pull_date: date) -> Scope:
    """Return the scope of business dates extracted on `pull_date`, including late-arriving changes."""
    extracted_df = union_by_name(
        feed.clean(extract_daily(tables[feed.table], "extracted_at", pull_date)).select(
            F.col(feed.day).alias("day"), "product"
        )
        for feed in (APPLICATIONS, DRAWDOWNS)
    )
    return Scope(days=[]).including(extracted_df, "day")
