"""Resolve reconciliation breaks by correcting copies of both ledgers to match the applications."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import all_of, all_present, first_matching_name, holds
from creditloom.functions.numbers import MONEY_TOTAL, money_sum, coalesce_money
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import diff_rows, union_by_name, union_sources
from creditloom.operators.skew import HotKeys, find_hot_keys
from creditloom.plans.reconcile.report import LEDGER_KEY, with_shared_status
from creditloom.sources.bundle import write_snapshots
from creditloom.sources.tables import Tables

SET_ASIDE = "SET_ASIDE"
INSERT = "INSERT"
COLLAPSE = "COLLAPSE"
UPDATE = "UPDATE"

COMPARED_COLUMNS = ("status", "amount")

# Columns copied from the application to an inserted entry, in addition to the compared columns.
_DESCRIPTIVE_COLUMNS = ("customer_id", "product", "biz_date")
_TABLE_BY_SIDE = {"LEFT": "ledger_left", "RIGHT": "ledger_right"}


class RepairVerificationError(RuntimeError):
    """Raised when the repaired ledger copies still differ from each other."""


def _aggregate_by_id(entries: DataFrame, _: HotKeys) -> DataFrame:
    return entries.groupBy(*LEDGER_KEY).agg(
        F.count("held").alias("rows_before"),
        money_sum("held.amount").alias("amount_before"),
        F.max_by("held", F.struct("held.posted_at", "held")).alias("held"),
        F.max("wanted").alias("wanted"),
    )


def corrections(ledger: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the corrective `action` for each ID where the ledger and the applications differ.

    Null IDs form a single group. Each row has `rows_before`, `amount_before`, `new_status`,
    `new_amount`, `amount_change` and the `new_row` that replaces the ID's rows: the latest one,
    updated with the application's status and amount. An unmapped status code is always a mismatch.
    """
    application = F.struct(*LEDGER_KEY, *COMPARED_COLUMNS, *_DESCRIPTIVE_COLUMNS).alias(
        "wanted"
    )
    actual = F.col("held")
    expected = F.col("wanted")
    rows_before = F.col("rows_before")
    postings = ledger.select(*LEDGER_KEY, F.struct("*").alias("held"))
    entries = union_by_name([postings, applications.select(*LEDGER_KEY, application)])
    aggregated = find_hot_keys(entries, LEDGER_KEY).apart(entries, _aggregate_by_id)
    is_match = ~actual.is_unmapped & all_of(
        actual[name].eqNullSafe(expected[name]) for name in COMPARED_COLUMNS
    )
    actions = {
        SET_ASIDE: expected.isNull(),
        INSERT: rows_before == 0,
        COLLAPSE: rows_before > 1,
    }

    values = {name: actual[name] for name in ledger.columns}
    values |= {
        name: F.coalesce(actual[name], expected[name]) for name in _DESCRIPTIVE_COLUMNS
    }
    values |= {name: expected[name] for name in (*LEDGER_KEY, *COMPARED_COLUMNS)}
    values["is_unmapped"] = F.lit(False)
    values["status_code"] = F.when(actual.status == expected.status, actual.status_code)
    new_row = F.struct(*[value.alias(name) for name, value in values.items()])
    return aggregated.filter(expected.isNull() | (rows_before != 1) | ~is_match).select(
        *LEDGER_KEY,
        first_matching_name(actions, UPDATE).alias("action"),
        "rows_before",
        "amount_before",
        expected.status.alias("new_status"),
        expected.amount.alias("new_amount"),
        (coalesce_money(expected.amount) - F.col("amount_before"))
        .cast(MONEY_TOTAL)
        .alias("amount_change"),
        F.when(expected.isNotNull(), new_row).alias("new_row"),
    )


def apply_corrections(
    ledger: DataFrame, corrections_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the corrected ledger and the rows that were removed or overwritten.

    Corrections describe the target state rather than a delta, so applying them is idempotent.
    """
    has_key = all_present(*LEDGER_KEY)
    correction_keys = corrections_df.select(*LEDGER_KEY, F.lit(True).alias("is_listed"))
    flagged = lookup_join(ledger.filter(has_key), correction_keys, LEDGER_KEY)
    unchanged = flagged.filter(~holds("is_listed"))
    affected = flagged.filter("is_listed")
    new_rows = corrections_df.filter(all_present("new_row")).select("new_row.*")
    repaired = union_by_name([unchanged, new_rows])
    removed = union_by_name([affected, ledger.filter(~has_key)])
    return repaired.select(*ledger.columns), removed.select(*ledger.columns)


def run_ledger_repair(tables: Tables, out: str) -> DataFrame:
    """Repair stored `copies` of both ledgers, and return the written `corrections` table.

    The copies use mapped statuses. Rows are written to `audit` before being removed or overwritten,
    and the source tables are not modified. Raises RepairVerificationError if the repaired copies
    differ in IDs, statuses or amounts.
    """
    left, right = with_shared_status(tables)
    left = left.withColumns(
        {"status_code": F.col("status"), "is_unmapped": F.lit(False)}
    )

    def write_copies(ledgers: Iterable[DataFrame]) -> dict[str, DataFrame]:
        written = write_snapshots(
            dict(zip(_TABLE_BY_SIDE.values(), ledgers)), f"{out}/copies"
        )
        return dict(zip(_TABLE_BY_SIDE, written.values()))

    def publish(name: str, side_dfs: Iterable[DataFrame]) -> DataFrame:
        combined = union_sources(dict(zip(_TABLE_BY_SIDE, side_dfs)), "side")
        return write_snapshots({name: combined}, out)[name]

    copies = write_copies([left, right])
    applications = tables["credit_application"]
    corrections_df = publish(
        "corrections", (corrections(copy, applications) for copy in copies.values())
    )
    repaired, removed = zip(
        *(
            apply_corrections(
                copies[side], corrections_df.filter(F.col("side") == side)
            )
            for side in copies
        )
    )
    publish("audit", removed)
    compared = (
        copy.select(*LEDGER_KEY, *COMPARED_COLUMNS)
        for copy in write_copies(repaired).values()
    )
    if difference := diff_rows(*compared).first():
        raise RepairVerificationError(f"the repaired ledgers differ: {difference}")
    return corrections_df
