"""Incrementally upsert nightly pulls into the stored records without rereading earlier pulls.

A run reads only the rows extracted in its span. An index tracks each id's current version and
location, so stale and duplicate rows are dropped without reading the stored data, and only affected
date partitions are rewritten. Regardless of how the spans are split or ordered, the result matches
a single full load of the same pulls.

A run first persists its moves as a write-ahead log: each record to upsert, with its previous
location. Applying the moves is idempotent, so an interrupted run resumes by replaying them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.columns import (
    all_of,
    all_present,
    differs,
    first_matching_name,
    holds,
)
from creditloom.functions.dates import day_of
from creditloom.operators.cleaning import validate_records
from creditloom.operators.joins import lookup_join, semi_join, anti_join
from creditloom.operators.key_ranges import range_pruned_semi_join
from creditloom.operators.observed import rule_failures, write_with_control_totals
from creditloom.operators.rows import latest_per_key, union_by_name
from creditloom.plans.ingest.feeds import APPLICATIONS, DRAWDOWNS, Feed
from creditloom.plans.ingest.pulls import DELETED, STORED
from creditloom.plans.ingest.records import (
    VERSION_ORDER,
    application_rules,
    drawdown_rules,
    get_latest_versions,
)
from creditloom.runtime import materialize, run_concurrently
from creditloom.scope import Scope, Span
from creditloom.sources.daily_table import DailyTable
from creditloom.sources.journal import Journal
from creditloom.sources.key_index import IDS_PER_BLOCK, KeyIndex
from creditloom.sources.tables import Tables
from creditloom.sources.versioned_table import VersionedTable

WAITING, QUARANTINED = "WAITING", "QUARANTINED"
STATES = (STORED, QUARANTINED, WAITING, DELETED)

FEED_NAMES = {APPLICATIONS: "CREDIT", DRAWDOWNS: "DRAWDOWN"}

_PLANNED, _APPLIED = "planned-", "applied-"


class FeedRecords:
    """Stores each record of a feed in exactly one of two tables, with an `index` of locations.

    `stored` holds valid records, partitioned by business date. `set_aside` holds the rest with their
    raw text and `state`, partitioned by pull date because their business date may be unparseable.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed, block_ids: int):
        self.feed = feed
        self.stored = DailyTable(spark, f"{folder}/stored", feed.day)
        self.set_aside = DailyTable(spark, f"{folder}/set_aside", "pulled_on")
        self._spark = spark
        self._indexes = f"{folder}/indexes"
        self._block_ids = block_ids
        self._rebuilt = Journal(spark, f"{folder}/indexes/_journal")
        # Drawdown index entries also carry the columns needed for per-application metrics.
        extra_cols = [APPLICATIONS.key, "status"] if feed is DRAWDOWNS else []
        self._entry = [
            *VERSION_ORDER,
            "state",
            feed.day,
            "amount",
            "pulled_on",
            *extra_cols,
        ]

    @property
    def index(self) -> KeyIndex:
        """The active index. Cleanup of other folders in `indexes` is left to a retention policy."""
        return self._index_named(next(reversed(self._rebuilt.steps()), "first"))

    def current(self, keys_df: DataFrame) -> DataFrame:
        """Look up the indexed version, state, date and amount for the materialized `keys_df`."""
        # Releasing a waiting record adds a second entry for the same version; prefer that one.
        order_by = [*VERSION_ORDER, F.col("state") != WAITING]
        return latest_per_key(self.index.find(keys_df), [self.feed.key], order_by)

    def newer(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming records that are new, or newer than their `previous` index entry."""
        key = self.feed.key
        empty_df = incoming_df.withColumn("state", F.lit(STORED)).limit(0)
        indexed_df = self.current(incoming_df) if self.index.exists() else empty_df
        indexed_version = F.struct(*[f"previous.{name}" for name in VERSION_ORDER])
        is_newer = F.col("previous").isNull() | (
            F.struct(*VERSION_ORDER) > indexed_version
        )
        return incoming_df.join(
            indexed_df.select(key, self._as_previous()), key, "left"
        ).filter(is_newer)

    def take_up(self, keys_df: DataFrame) -> DataFrame:
        """Read `set_aside` records by id and `pulled_on`, adding their index entry as `previous`."""
        pull_dates = keys_df.agg(F.collect_set("pulled_on")).first()[0]
        matched_df = semi_join(
            self.set_aside.read(Scope(pull_dates)), keys_df.select(self.feed.key)
        )
        return matched_df.select("*", self._as_previous()).drop("state", "failed_rules")

    def carry_out(self, moves_df: DataFrame) -> None:
        """Delete each record from its previous location, write it to its new one and index it."""
        is_stored = F.col("state") == STORED
        ids_df = moves_df.select(self.feed.key)
        entries_df = moves_df.select(self.feed.key, *self._entry)
        records_df = moves_df.drop("previous")
        stored_dates, pull_dates = (
            union_by_name([entries_df, moves_df.select("previous.*")])
            .agg(
                F.collect_set(F.when(is_stored, F.col(self.feed.day))),
                F.collect_set(F.when(~is_stored, F.col("pulled_on"))),
            )
            .first()
        )
        valid_df = records_df.filter(is_stored).drop(
            "raw", "deleted", "failed_rules", "state"
        )
        run_concurrently(
            moves_df.sparkSession,
            partial(self.stored.exchange, ids_df, valid_df, stored_dates),
            partial(
                self.set_aside.exchange,
                ids_df,
                records_df.filter(~is_stored),
                pull_dates,
            ),
            partial(self.index.add, entries_df),
        )

    def reindex(self) -> None:
        """Rebuild the index with one entry per record, and switch to it once it is complete."""
        stored_df = self.stored.read().withColumn("state", F.lit(STORED))
        records_df = union_by_name([stored_df, self.set_aside.read()])
        index_name = uuid.uuid4().hex[:16]
        self._index_named(index_name).add(
            records_df.select(self.feed.key, *self._entry)
        )
        self._rebuilt.record(index_name)

    def _index_named(self, name: str) -> KeyIndex:
        return KeyIndex(
            self._spark, f"{self._indexes}/{name}", self.feed.key, self._block_ids
        )

    def _as_previous(self) -> Column:
        return F.struct(*self._entry).alias("previous")


class ChangeFeed:
    """Maintains both feeds' records and a per-run change log in a folder. Runs must not overlap.

    `block_ids` is passed to `KeyIndex` and must not change for a given folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, block_ids: int = IDS_PER_BLOCK
    ):
        self._spark, self._folder = spark, folder
        self.applications = FeedRecords(
            spark, f"{folder}/applications", APPLICATIONS, block_ids
        )
        self.drawdowns = FeedRecords(spark, f"{folder}/drawdowns", DRAWDOWNS, block_ids)
        self._waiting = VersionedTable(spark, f"{folder}/drawdowns/waiting")
        self._journal = Journal(spark, f"{folder}/journal")

    def apply(self, tables: Tables, span: Span) -> int:
        """Apply the pulls in `span`, unless already applied, and return the run number.

        From `tables`, reads the span's raw rows and the `credit_application` ids in the key ranges
        referenced by incoming or waiting drawdowns.
        """
        self._finish_planned_runs()
        if span.name not in self._recorded(_PLANNED):
            self._per_feed(partial(self._plan, tables, span))
            self._journal.record(_PLANNED + span.name)
            self._finish_planned_runs()
        return self.runs().index(span.name) + 1

    def compact_indexes(self) -> None:
        """Drop superseded index entries and compact small files. Scans all records."""
        self._finish_planned_runs()
        self._per_feed(FeedRecords.reindex)

    def runs(self) -> list[str]:
        """Return the span names of completed runs, oldest first."""
        return self._recorded(_APPLIED)

    def moves(self, run_name: str, feed: Feed) -> DataFrame:
        """Return the records a run upserted, each with its `state` and `previous` index entry."""
        return self._output(run_name, feed, "moves").read()

    def changes(self, first_run: int = 1) -> DataFrame:
        """Return inserts and state, date or amount changes, per run from `first_run` onward.

        The `previous_` columns hold the values before the run, and are null for new records.
        """
        return self._of_runs("changes", first_run)

    def controls(self, first_run: int = 1) -> DataFrame:
        """Return control totals for the moves of each run and feed: one row per state and rule."""
        return self._of_runs("controls", first_run)

    def _recorded(self, prefix: str) -> list[str]:
        steps = self._journal.steps()
        return [step.removeprefix(prefix) for step in steps if step.startswith(prefix)]

    def _output(self, run_name: str, feed: Feed, output_name: str) -> VersionedTable:
        return VersionedTable(
            self._spark, f"{self._folder}/runs/{run_name}/{feed.table}/{output_name}"
        )

    def _of_runs(self, output_name: str, first_run: int) -> DataFrame:
        run_names = self.runs()[first_run - 1 :]
        if not run_names:
            raise FileNotFoundError(
                f"{self._folder} has no finished run number {first_run}"
            )
        return union_by_name(
            self._output(run_name, feed, output_name)
            .read()
            .select(F.lit(run_no).alias("run_no"), F.lit(feed_name).alias("feed"), "*")
            for run_no, run_name in enumerate(run_names, start=first_run)
            for feed, feed_name in FEED_NAMES.items()
        )

    def _per_feed(self, step: Callable[[FeedRecords], None]) -> None:
        run_concurrently(
            self._spark, partial(step, self.applications), partial(step, self.drawdowns)
        )

    def _plan(self, tables: Tables, span: Span, store: FeedRecords) -> None:
        """Persist one feed's planned moves, collecting control totals during the write."""
        feed = store.feed
        incoming_df = feed.clean(
            get_latest_versions(_read_pulls(tables, feed, span), feed.key)
        )
        incoming_df = materialize(
            incoming_df.withColumn("pulled_on", day_of("extracted_at")), "pulled"
        )
        moves_df = store.newer(incoming_df)
        rules = application_rules()
        state_cases = {}
        if feed is DRAWDOWNS:
            moves_df = self._with_released(moves_df, incoming_df, tables, span)
            rules = {"application_known": F.col("is_known"), **drawdown_rules()}
            state_cases = {DELETED: F.col("deleted"), WAITING: ~holds("is_known")}
        state = first_matching_name(
            {**state_cases, QUARANTINED: ~F.col("is_valid")}, STORED
        )
        moves_df = validate_records(moves_df, rules).withColumn("state", state)
        totals_df = write_with_control_totals(
            moves_df.drop("is_known", "is_valid"),
            self._output(span.name, feed, "moves").replace,
            {name: F.col("state") == name for name in STATES} | rule_failures(rules),
        )
        self._output(span.name, feed, "controls").replace(totals_df)

    def _with_released(
        self, moves_df: DataFrame, incoming_df: DataFrame, tables: Tables, span: Span
    ) -> DataFrame:
        """Add waiting drawdowns whose application has arrived.

        Sets `is_known` on every row that references a known application.
        """
        waiting_df = self._waiting.read() if self._waiting.exists() else None
        drawdowns_df = (
            incoming_df
            if waiting_df is None
            else union_by_name([incoming_df, waiting_df])
        )
        known_ids_df = self._known_applications(drawdowns_df, tables, span)
        if waiting_df is not None:
            released_df = self.drawdowns.take_up(semi_join(waiting_df, known_ids_df))
            moves_df = get_latest_versions(
                union_by_name([moves_df, released_df]), DRAWDOWNS.key
            )
        lookup_df = known_ids_df.withColumn("is_known", F.lit(True))
        return lookup_join(
            moves_df,
            lookup_df,
            [APPLICATIONS.key],
            [DRAWDOWNS.key],
            sample_from=drawdowns_df,
        )

    def _known_applications(
        self, drawdowns_df: DataFrame, tables: Tables, span: Span
    ) -> DataFrame:
        """Return the referenced ids found in `credit_application`, this span or the index."""
        key = APPLICATIONS.key
        index = self.applications.index
        ids_df = materialize(
            drawdowns_df.select(key).filter(all_present(key)).distinct(), "named"
        )
        matched_dfs = [
            range_pruned_semi_join(tables["credit_application"].select(key), ids_df),
            semi_join(_read_pulls(tables, APPLICATIONS, span).select(key), ids_df),
        ]
        matched_dfs += [index.find(ids_df).select(key)] if index.exists() else []
        return materialize(union_by_name(matched_dfs).distinct(), "known")

    def _finish_planned_runs(self) -> None:
        for run_name in self._recorded(_PLANNED)[len(self.runs()) :]:
            self._per_feed(partial(self._carry_out, run_name))
            self._journal.record(_APPLIED + run_name)

    def _carry_out(self, run_name: str, store: FeedRecords) -> None:
        feed = store.feed
        moves_df = self.moves(run_name, feed)
        store.carry_out(moves_df)
        self._output(run_name, feed, "changes").replace(
            _filter_effective_changes(moves_df, feed)
        )
        if feed is DRAWDOWNS:
            # A drawdown with no application id can only be released by a new version.
            is_releasable = (F.col("state") == WAITING) & all_present(APPLICATIONS.key)
            waiting_dfs = [
                moves_df.filter(is_releasable).select(
                    feed.key, APPLICATIONS.key, "pulled_on"
                )
            ]
            if self._waiting.exists():
                waiting_dfs.append(
                    anti_join(self._waiting.read(), moves_df.select(feed.key))
                )
            self._waiting.replace(union_by_name(waiting_dfs).hint("rebalance"))


def _read_pulls(tables: Tables, feed: Feed, span: Span) -> DataFrame:
    return span.select(tables[feed.table], "extracted_at")


def _filter_effective_changes(moves_df: DataFrame, feed: Feed) -> DataFrame:
    tracked_cols = {"state": "state", "record_date": feed.day, "amount": "amount"}
    previous_values = {
        name: F.col("previous")[column] for name, column in tracked_cols.items()
    }
    is_unchanged = all_of(
        ~differs(column, previous_values[name]) for name, column in tracked_cols.items()
    )
    return moves_df.filter(~is_unchanged).select(
        F.col(feed.key).alias("record_id"),
        "row_version",
        *[F.col(column).alias(name) for name, column in tracked_cols.items()],
        *[value.alias(f"previous_{name}") for name, value in previous_values.items()],
    )
