"""Roll-forward reconciliation of stored records: opening balance, movements, closing balance.

Every `ChangeFeed` run logs its changes. Row counts and amounts per feed and business date are
rolled forward from that log alone, which explains why a date's totals differ between runs. The
totals of the stored files must match the closing balances. A mismatch means records were lost,
duplicated or modified outside the runs, which a run would not otherwise detect.

Posting balances reads one run's changes and one row per day of history. Reconciliation reads the
amounts for the requested dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.columns import differs, first_matching_name, holds
from creditloom.functions.numbers import money_sum
from creditloom.operators.rows import union_by_name, union_sources
from creditloom.plans.ingest.change_feed import FEED_NAMES, WAITING, ChangeFeed
from creditloom.plans.ingest.pulls import DELETED, STORED
from creditloom.scope import Scope, Span
from creditloom.sources.key_index import IDS_PER_BLOCK
from creditloom.sources.tables import Tables
from creditloom.sources.versioned_table import VersionedTable

ACCOUNT_KEYS = ["feed", "record_date"]

# Effect of each movement type on a date's stored row count.
MOVEMENT_SIGNS = {
    "new": 1,
    "released": 1,
    "mended": 1,
    "moved_in": 1,
    "corrected": 0,
    "moved_out": -1,
    "voided": -1,
    "set_aside": -1,
}


class BalanceMismatchError(RuntimeError):
    """Raised when a date's stored records do not match its closing balance."""


def derive_movements(changes_df: DataFrame) -> DataFrame:
    """Convert `ChangeFeed.changes` into entries with a `movement` type and a signed `amount`.

    A date change produces an outflow from the old date and an inflow to the new one. An amount
    change on the same date produces a `corrected` entry for the difference. Changes to records that
    remain in `set_aside` produce no entries.
    """
    state = F.col("state")
    previous_state = F.col("previous_state")
    amount = F.col("amount")
    previous_amount = F.col("previous_amount")
    is_stored = state == STORED
    was_stored = holds(previous_state == STORED)
    is_correction = (
        is_stored & was_stored & ~differs("record_date", "previous_record_date")
    )
    inflow_cases = {
        "corrected": is_correction,
        "moved_in": was_stored,
        "released": previous_state == WAITING,
    }
    inflow_type = first_matching_name(
        {"new": previous_state.isNull(), **inflow_cases}, "mended"
    )
    outflow_type = first_matching_name(
        {"moved_out": is_stored, "voided": state == DELETED}, "set_aside"
    )

    def build_entry(date_col: str, movement: Column, net_amount: Column) -> Column:
        return F.struct(
            F.col(date_col).alias("record_date"),
            movement.alias("movement"),
            net_amount.alias("amount"),
        )

    inflow = build_entry(
        "record_date",
        inflow_type,
        amount - F.when(is_correction, previous_amount).otherwise(0),
    )
    outflow = build_entry("previous_record_date", outflow_type, -previous_amount)
    entries = F.array(
        F.when(is_stored, inflow), F.when(was_stored & ~is_correction, outflow)
    )
    return changes_df.select("feed", F.inline(F.array_compact(entries)))


def roll_forward(
    changes_df: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Compute opening, per-movement and closing `_rows` and `_amount` for each feed and date.

    Opening balances are the closing balances in `previous_df`, and are carried forward even when
    `has_moved` is false. Movement row counts are never negative; movement amounts are signed.
    """
    entries_df = derive_movements(changes_df).withColumn("records", F.lit(1))
    if previous_df is not None:
        opening_df = previous_df.select(*ACCOUNT_KEYS, "closing_rows", "closing_amount")
        opening_df = opening_df.toDF(*ACCOUNT_KEYS, "records", "amount")
        entries_df = union_by_name(
            [entries_df, opening_df.withColumn("movement", F.lit("opening"))]
        )

    signs = {"opening": 1, **MOVEMENT_SIGNS}
    agg_exprs = []
    for name in signs:
        is_match = F.col("movement") == name
        agg_exprs.append(
            F.sum(F.when(is_match, F.col("records")).otherwise(0)).alias(f"{name}_rows")
        )
        agg_exprs.append(money_sum("amount", is_match).alias(f"{name}_amount"))
    balances_df = entries_df.groupBy(*ACCOUNT_KEYS).agg(
        *agg_exprs, money_sum("amount").alias("closing_amount")
    )
    return balances_df.select(
        *balances_df.columns[:-1],
        sum(sign * F.col(f"{name}_rows") for name, sign in signs.items()).alias(
            "closing_rows"
        ),
        "closing_amount",
        (sum(F.col(f"{name}_rows") for name in MOVEMENT_SIGNS) > 0).alias("has_moved"),
    )


class DayBalances:
    """Maintains one table of daily balances per `ChangeFeed` run, in the change feed's folder."""

    def __init__(
        self, spark: SparkSession, folder: str, block_ids: int = IDS_PER_BLOCK
    ):
        self._spark, self._folder = spark, folder
        self.records = ChangeFeed(spark, folder, block_ids)

    def apply(self, tables: Tables, span: Span) -> None:
        """Apply the pulls in `span`, then reconcile the affected dates with `prove`."""
        run_no = self.records.apply(tables, span)
        self.prove(self.sheets(run_no).agg(F.collect_set("record_date")).first()[0])

    def sheets(self, first_run: int = 1) -> DataFrame:
        """Return the `roll_forward` rows with movements, per `run_no` from `first_run` onward."""
        runs = range(first_run, self._post(at_least=first_run) + 1)
        balances_df = union_by_name(
            self._sheet(n).read().select(F.lit(n).alias("run_no"), "*") for n in runs
        )
        return balances_df.filter("has_moved").drop("has_moved")

    def discrepancies(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return each feed and date whose actual (`held`) and expected (`due`) totals differ.

        Compares row counts and amounts for `days`, or for all dates if `days` is None.
        """
        closing_df = self._sheet(self._post()).read()
        expected_df = closing_df.select(*ACCOUNT_KEYS, "closing_rows", "closing_amount")
        actual_by_feed = {
            FEED_NAMES[store.feed]: store.stored.read(Scope(days)).select(
                F.col(store.feed.day).alias("record_date"),
                "amount",
                F.lit(True).alias("is_held"),
            )
            for store in (self.records.applications, self.records.drawdowns)
        }
        return (
            union_by_name(
                [
                    Scope(days).select(expected_df, "record_date"),
                    union_sources(actual_by_feed, "feed"),
                ]
            )
            .groupBy(*ACCOUNT_KEYS)
            .agg(
                F.zeroifnull(F.sum("closing_rows")).alias("due_rows"),
                money_sum("closing_amount").alias("due_amount"),
                F.count("is_held").alias("held_rows"),
                money_sum("amount").alias("held_amount"),
            )
            .filter(
                differs("due_rows", "held_rows") | differs("due_amount", "held_amount")
            )
        )

    def prove(self, days: Sequence[date] | None = None) -> None:
        """Raise `BalanceMismatchError` if there are any `discrepancies`.

        Complete any interrupted run before calling this.
        """
        first_mismatch = self.discrepancies(days).orderBy(*ACCOUNT_KEYS).first()
        if first_mismatch:
            raise BalanceMismatchError(
                f"the stored records do not add up: {first_mismatch}"
            )

    def _sheet(self, run_no: int) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._folder}/balances/{run_no}")

    def _post(self, at_least: int = 1) -> int:
        """Backfill missing balances for completed runs and return the latest run number."""
        last_run = last_posted = len(self.records.runs())
        if last_run < at_least:
            raise FileNotFoundError(
                f"{self._folder} has no finished run number {at_least}"
            )
        while last_posted and not self._sheet(last_posted).exists():
            last_posted -= 1
        for run_no in range(last_posted + 1, last_run + 1):
            changes_df = self.records.changes(run_no).filter(F.col("run_no") == run_no)
            previous_df = self._sheet(run_no - 1).read() if run_no > 1 else None
            self._sheet(run_no).replace(roll_forward(changes_df, previous_df))
        return last_run
