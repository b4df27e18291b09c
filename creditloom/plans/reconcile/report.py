"""The two-way reconciliation report. Breaks are reported as data; neither ledger is modified."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.columns import all_present
from creditloom.functions.dates import day_of, timestamp_ntz_literal
from creditloom.functions.numbers import money_sum, ratio
from creditloom.operators import reconcile
from creditloom.operators.codes import StatusMap
from creditloom.operators.filters import on_days
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import union_by_name, union_sources
from creditloom.plans.ingest.databases import run_ledger_extract
from creditloom.runtime import cached, materialize, run_concurrently
from creditloom.scope import Scope
from creditloom.sources.bundle import write_snapshots
from creditloom.sources.jdbc import Database
from creditloom.sources.tables import Tables
from creditloom.sources.workbook import Worksheet, export_workbooks, read_lines

LEDGER_TABLES = ("ledger_left", "ledger_right")
LEDGER_KEY = ["application_id"]
CONTROL_GROUP = ["biz_date", "product"]


class OutOfBalanceError(RuntimeError):
    """The reconciled items do not add up to the control totals, so the report cannot be trusted."""


def with_shared_status(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return both ledgers, mapping the right ledger's `status_code` to `status`."""
    status_map = StatusMap(tables["status_map"])
    right = status_map.translate(tables["ledger_right"], {"status_code": "status"})
    return tables["ledger_left"], right


def check_balance(outcomes: DataFrame, control_totals: DataFrame) -> None:
    """Raise OutOfBalanceError if the independently computed sheets differ in any ledger total."""
    sums = [F.sum(name).alias(name) for name in reconcile.both_sides("rows", "amount")]
    item_sums, control_sums = run_concurrently(
        outcomes.sparkSession,
        outcomes.agg(*sums).first,
        control_totals.agg(*sums).first,
    )
    if item_sums != control_sums:
        raise OutOfBalanceError(
            f"the items add up to {item_sums}, the control totals to {control_sums}"
        )


def repeated_entries(breaks: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the ledger rows for DUPLICATE_KEY breaks, with their `side` and count (`copies`)."""
    duplicate_keys = breaks.filter(F.col("outcome") == reconcile.DUPLICATE_KEY).select(
        *LEDGER_KEY
    )
    entries = union_sources({"LEFT": left, "RIGHT": right}, "side")
    duplicates = lookup_join(entries, duplicate_keys, LEDGER_KEY, how="inner")
    return duplicates.groupBy(*entries.columns).agg(F.count("*").alias("copies"))


def _select_comparison_columns(tables: Tables) -> tuple[DataFrame, DataFrame]:
    left, right = with_shared_status(tables)
    columns = [*LEDGER_KEY, *CONTROL_GROUP, "status", "amount", "posted_at"]
    return left.select(*columns), right.select(*columns, "status_code", "is_unmapped")


def _reconcile_items(
    left: DataFrame, right: DataFrame, tolerance: Decimal = Decimal(0)
) -> DataFrame:
    """Return every item with its `outcome` and its earliest posting date as `posted_on`."""
    paired = reconcile.pair_up(left, right, LEDGER_KEY, null_keys=True)
    dated = paired.withColumn(
        "posted_on", day_of(F.least(*reconcile.both_sides("posted_at")))
    )
    return reconcile.classify(dated, LEDGER_KEY, ["status"], tolerance)


def run_reconciliation(
    tables: Tables,
    out: str,
    cut_off: datetime | None = None,
    tolerance: Decimal = Decimal(0),
) -> dict[str, DataFrame]:
    """Reconcile the ledgers' statuses and amounts, and return the published sheets by name.

    Both ledgers are snapshotted first, up to the same `cut_off` if given, so that every sheet
    uses the same rows and later postings do not affect the audit trail. The sheets are `outcomes`,
    `daily_outcomes`, `breaks`, `repeated_entries`, `status_matrix` and `control_totals`. No sheet
    is published if the balance check fails.
    """
    before_cut_off = (
        F.lit(True)
        if cut_off is None
        else F.col("posted_at") < timestamp_ntz_literal(cut_off)
    )
    extracts = write_snapshots(
        {n: tables[n].filter(before_cut_off) for n in LEDGER_TABLES}, f"{out}/extracts"
    )
    return _publish({**extracts, "status_map": tables["status_map"]}, out, tolerance)


def run_database_reconciliation(
    left: Database,
    right: Database,
    status_map: DataFrame,
    out: str,
    cut_off: datetime,
    tolerance: Decimal = Decimal(0),
) -> dict[str, DataFrame]:
    """Reconcile two databases as in `run_reconciliation`, writing one folder per `cut_off`.

    Nothing is published unless the totals of both stored extracts match their source databases.
    """
    spark = status_map.sparkSession
    tasks = [
        partial(run_ledger_extract, spark, database, f"{out}/extracts", cut_off, name)
        for name, database in zip(LEDGER_TABLES, (left, right))
    ]
    # Read sequentially when both ledgers share a database, to stay within its connection limit.
    extracts = (
        [task() for task in tasks]
        if left.url == right.url
        else run_concurrently(spark, *tasks)
    )
    tables = dict(zip(LEDGER_TABLES, extracts), status_map=status_map)
    return _publish(tables, f"{out}/{cut_off:%Y%m%dT%H%M%S}", tolerance)


def _publish(extracts: Tables, out: str, tolerance: Decimal) -> dict[str, DataFrame]:
    left, right = _select_comparison_columns(extracts)
    with (
        cached(_reconcile_items(left, right, tolerance)) as items,
        cached(reconcile.outcome_totals(items)) as outcomes,
        cached(
            reconcile.reconcile_totals(left, right, CONTROL_GROUP)
        ) as control_totals,
    ):
        check_balance(outcomes, control_totals)
        sheets = {
            "outcomes": outcomes,
            "daily_outcomes": reconcile.outcome_totals(items, ["posted_on"]),
            "breaks": items.filter(F.col("outcome") != reconcile.MATCH),
            "status_matrix": reconcile.status_matrix(items, LEDGER_KEY),
            "control_totals": control_totals,
        }
        published = write_snapshots(
            {name: df.hint("rebalance") for name, df in sheets.items()}, out
        )
    duplicates = repeated_entries(published["breaks"], left, right)
    return published | write_snapshots({"repeated_entries": duplicates}, out)


def items_first_posted(tables: Tables, scope: Scope) -> DataFrame:
    """Return the reconciled items whose earliest posting date is in `scope`.

    Only IDs with a posting in scope are shuffled, but each with its full posting history.
    """
    ledgers = _select_comparison_columns(tables)
    if scope.days is not None:
        in_scope = on_days("posted_at", scope.days)
        has_id = all_present(*LEDGER_KEY)
        ids = union_by_name(
            ledger.filter(in_scope & has_id).select(*LEDGER_KEY) for ledger in ledgers
        )
        ids = materialize(
            ids.distinct().withColumn("is_posted", F.lit(True)), "posted-ids"
        )
        is_needed = F.col("is_posted") | (in_scope & ~has_id)
        flagged = (lookup_join(ledger, ids, LEDGER_KEY) for ledger in ledgers)
        ledgers = [ledger.filter(is_needed).drop("is_posted") for ledger in flagged]
    return scope.select(_reconcile_items(*ledgers), "posted_on")


def run_reconciliation_workbooks(
    tables: Tables, out: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Write a workbook for the items first posted on each of `days`, and return the written rows.

    The `summary` sheet has one row per outcome, and `breaks` has one per mismatched ID. Each row
    shows the item count, its share of the daily total, and the amounts on both sides.
    """
    scope, outcome = Scope(days), F.col("outcome")
    items = items_first_posted(tables, scope)
    break_id = F.when(outcome != reconcile.MATCH, F.col("application_id"))
    items = items.withColumn("application_id", break_id)
    totals = materialize(
        reconcile.outcome_totals(items, ["posted_on", *LEDGER_KEY]), "lines"
    )
    amount_cols = reconcile.both_sides("amount")
    summary = materialize(
        totals.groupBy(
            "posted_on", outcome, F.lit(None).cast("bigint").alias("application_id")
        )
        .agg(
            F.sum("items").alias("items"),
            *[money_sum(name).alias(name) for name in amount_cols],
        )
        .withColumn("of_day", F.sum("items").over(Window.partitionBy("posted_on"))),
        "reconciliation-summary",
    )
    breaks = lookup_join(
        totals.filter(all_present(*LEDGER_KEY)),
        summary.select("posted_on", outcome, "of_day"),
        ["posted_on", "outcome"],
        spread_by=LEDGER_KEY,
    )
    sort_cols = ["outcome", *LEDGER_KEY]
    columns = [
        "posted_on",
        *sort_cols,
        "items",
        ratio("share", "items", "of_day"),
        *amount_cols,
    ]
    sheets = [
        Worksheet("summary", summary.select(*columns), sort_cols),
        Worksheet("breaks", breaks.select(*columns), sort_cols),
    ]
    export_workbooks(sheets, ["posted_on"], out, replacing=scope.covers("posted_on"))
    return scope.select(read_lines(sheets, ["posted_on"], out), "posted_on")
