"""Command-line interface with one subcommand per job, for use with any scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from creditloom.catalog import discover_queries
from creditloom.operators.codes import StatusMap
from creditloom.plans.ingest import databases, feeds, landing, pulls, systems
from creditloom.plans.ingest.balances import DayBalances
from creditloom.plans.ingest.change_feed import ChangeFeed
from creditloom.plans.metrics.trends import run_applicant_sketches
from creditloom.plans.pricing import monitor as price_monitor
from creditloom.plans.pricing.waves import run_repricing_watch, run_repricing_waves
from creditloom.plans.process.monitor import (
    MAX_WAIT,
    run_process_monitor,
    run_process_workbooks,
)
from creditloom.plans.process.outlook import run_case_outlook
from creditloom.plans.process.waits import HORIZON_HOURS, run_wait_curves
from creditloom.plans.reconcile import report as reconciliation
from creditloom.plans.reconcile.breaks import CENT, match_within_tolerance
from creditloom.plans.reconcile.bridge import run_total_bridge
from creditloom.plans.reconcile.certificate import run_certified_report
from creditloom.plans.reconcile.ranges import run_checksum_reconciliation
from creditloom.plans.reconcile.repair import run_ledger_repair
from creditloom.plans.reports import daily_risk, exports, nightly
from creditloom.plans.reports.from_databases import ReportSources, run_database_report
from creditloom.plans.reports.incremental import IncrementalReport
from creditloom.plans.segments import search
from creditloom.plans.segments.customers import run_customer_master
from creditloom.plans.segments.whitelists import (
    TARGET_DIMENSIONS,
    run_target_segment_report,
)
from creditloom.plans.upkeep import backfill, history, merges, restatement
from creditloom.scope import Scope, Span
from creditloom.session import build_session
from creditloom.sources.balanced_ranges import BalancedSplit
from creditloom.sources.bundle import export_daily_workbooks, write_snapshots
from creditloom.sources.jdbc import Database
from creditloom.sources.key_index import IDS_PER_BLOCK
from creditloom.sources.tables import ParquetTables
from creditloom.streaming.ledgers import StreamingReconciliation
from creditloom.streaming.process import CaseProgress, StageCounts
from creditloom.streaming.records import LatestVersions, PayoutTotals, PriceRaises

PASSWORD_ENV_VAR = "CREDITLOOM_DB_PASSWORD"

Action = Callable[[SparkSession, Namespace], object]

_LIVE_TABLES = {
    "stage-counts": StageCounts,
    "case-progress": CaseProgress,
    "latest-versions": LatestVersions,
    "payout-totals": PayoutTotals,
    "price-raises": PriceRaises,
    "reconciliation": StreamingReconciliation,
}

# Database names for multi-database jobs. Each has its own --<name>-url and --<name>-user.
_LEDGER_DATABASES = ("left", "right")
_REPORT_DATABASES = ("credit", "drawdown", "legacy")

_OPTIONS = {
    "data": {"required": True, "help": "folder of input tables"},
    "out": {"required": True, "help": "folder that the job writes to"},
    "days": {"type": date.fromisoformat, "nargs": 2, "metavar": ("FIRST", "LAST")},
    "products": {"nargs": "+"},
    "run-id": {"required": True, "help": "starting the same run again resumes it"},
    "pulled-on": {
        "type": date.fromisoformat,
        "help": "run the days that this day's pull changed",
    },
    "workbooks": {
        "action": "store_true",
        "help": "also write an Excel workbook per day",
    },
    "as-of": {"type": datetime.fromisoformat, "required": True},
    "max-wait-hours": {"type": float, "default": MAX_WAIT / timedelta(hours=1)},
    "cut-off": {"type": datetime.fromisoformat, "required": True},
    "last-cut-off": {
        "type": datetime.fromisoformat,
        "help": "build on the run of this cut-off",
    },
    "tolerance": {"type": Decimal, "default": Decimal(0)},
    "lists": {"nargs": "+", "required": True},
    "criteria": {
        "type": json.loads,
        "default": [],
        "help": "a JSON list of profile criteria",
    },
    "dims": {"nargs": "+", "default": TARGET_DIMENSIONS},
    "table": {"required": True, "choices": _LIVE_TABLES},
    "inbox": {
        "required": True,
        "help": "folder with a subfolder of arriving files per table",
    },
    "every": {
        "help": "keep running at this interval, such as '5 minutes'; else catch up and stop"
    },
    "url": {
        "required": True,
        "help": f"JDBC URL; the password is read from {PASSWORD_ENV_VAR}",
    },
    "user": {},
    "ledger": {"choices": reconciliation.LEDGER_TABLES, "default": "ledger_right"},
    **{
        f"{name}-url": {
            "required": True,
            "help": f"password in {PASSWORD_ENV_VAR}_{name.upper()}",
        }
        for name in (*_LEDGER_DATABASES, *_REPORT_DATABASES)
    },
    **{f"{name}-user": {} for name in (*_LEDGER_DATABASES, *_REPORT_DATABASES)},
    "sql": {
        "required": True,
        "help": "a SELECT statement in the database's own dialect",
    },
    "schema": {
        "required": True,
        "help": "its columns, such as 'id bigint, amount decimal(18,2)'",
    },
    "split-by": {"required": True, "help": "a number, date or time column"},
    "tie-breaker": {
        "help": "a key column, by which a frequent value is spread over ranges"
    },
    "ranges": {"type": int, "default": BalancedSplit.ranges},
    "pulled-from": {
        "type": datetime.fromisoformat,
        "help": "by default, from the first pull",
    },
    "pulled-before": {"type": datetime.fromisoformat, "required": True},
    "block-ids": {
        "type": int,
        "default": IDS_PER_BLOCK,
        "help": "ids per block of the index",
    },
    "horizon-hours": {"type": int, "nargs": "+", "default": HORIZON_HOURS},
    "days-apart": {"type": int, "default": 1},
    "amount-apart": {"type": Decimal, "default": CENT},
    "along": {
        "nargs": "+",
        "default": search.SEARCH_DIMENSIONS,
        "metavar": "DIMENSION",
    },
    "min-applications": {"type": int, "default": search.MIN_APPLICATIONS},
    "min-share": {"type": float, "default": search.MIN_SHARE},
    "max-connections": {"type": int, "default": Database.max_connections},
    "name": {"required": True, "choices": discover_queries(), "metavar": "QUERY"},
    "save-to": {
        "help": "new folder for the whole result; without it, the first rows are shown"
    },
}
_PATH_OPTIONS = ("data", "out")
_SCOPED_OPTIONS = (*_PATH_OPTIONS, "days", "products")
_CONNECTION_OPTIONS = ("out", "url", "user", "max-connections")
_PULL_RANGE_OPTIONS = ("pulled-from", "pulled-before", "block-ids")
_PARTITION_OPTIONS = ("split-by", "ranges", "tie-breaker")


def _scope(args: Namespace) -> Scope:
    products = getattr(args, "products", None)
    return Scope.between(*args.days, products) if args.days else Scope(None, products)


def _database_from_args(args: Namespace) -> Database:
    return Database(
        args.url, args.user, os.environ.get(PASSWORD_ENV_VAR), args.max_connections
    )


def _connection_option_names(names: Sequence[str]) -> list[str]:
    return [
        *(f"{name}-{part}" for name in names for part in ("url", "user")),
        "max-connections",
    ]


def _databases_from_args(args: Namespace, names: Sequence[str]) -> list[Database]:
    return [
        Database(
            getattr(args, f"{name}_url"),
            getattr(args, f"{name}_user"),
            os.environ.get(f"{PASSWORD_ENV_VAR}_{name.upper()}"),
            args.max_connections,
        )
        for name in names
    ]


def _make_job_command(
    job: Callable, options: Sequence[str]
) -> tuple[Action, Sequence[str]]:
    """Build a command for a job taking input tables, an output directory and an optional scope."""

    def action(spark: SparkSession, args: Namespace) -> None:
        job(
            ParquetTables(spark, args.data),
            args.out,
            *([_scope(args)] if "days" in args else []),
        )

    action.__doc__ = job.__doc__
    return action, options


def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the full nightly job, from the raw extracts to the published report."""
    tables = ParquetTables(spark, args.data)
    scope = _scope(args)
    if args.pulled_on:
        changed_scope = feeds.scope_of_pull(tables, args.pulled_on)
        scope = Scope([*changed_scope.days, *(scope.days or ())], args.products)
    job = nightly.NightlyRun(spark, tables, args.out, args.run_id, scope)
    job.execute()
    if args.workbooks:
        tabs = nightly.WORKBOOK_TABS
        export_daily_workbooks(spark, job.report_folder, tabs, job.published_scope())


def _apply_pulls(spark: SparkSession, args: Namespace) -> None:
    """Apply the pulls in a time range to the stored records and balance the affected days."""
    span = Span(args.pulled_from, args.pulled_before)
    DayBalances(spark, args.out, args.block_ids).apply(
        ParquetTables(spark, args.data), span
    )


def _verify_balances(spark: SparkSession, args: Namespace) -> None:
    """Verify record counts in a directory of applied pulls against the recorded balances."""
    DayBalances(spark, args.out).prove(_scope(args).days)


def _run_nightly_incremental(spark: SparkSession, args: Namespace) -> None:
    """Apply the pulls in a time range and republish the report for the affected days only."""
    span = Span(args.pulled_from, args.pulled_before)
    report = IncrementalReport(spark, args.out, args.workbooks, args.block_ids)
    report.run(ParquetTables(spark, args.data), span)


def _compact_indexes(spark: SparkSession, args: Namespace) -> None:
    """Compact the id indexes in a directory of applied pulls. Run this every few months."""
    ChangeFeed(spark, args.out, args.block_ids).compact_indexes()


def _publish_database_report(spark: SparkSession, args: Namespace) -> None:
    """Extract from the three databases and publish the daily report with its Excel workbooks.

    Only the status map is read from the input directory.
    """
    sources = ReportSources(*_databases_from_args(args, _REPORT_DATABASES), args.ranges)
    status_map = ParquetTables(spark, args.data)["status_map"]
    run_database_report(sources, status_map, args.out, _scope(args))


def _publish_risk_report(spark: SparkSession, args: Namespace) -> None:
    """Publish the daily risk report and, optionally, its Excel workbooks."""
    daily_risk.run_daily_risk_report(
        ParquetTables(spark, args.data), args.out, _scope(args)
    )
    if args.workbooks:
        export_daily_workbooks(spark, args.out, daily_risk.WORKBOOK_TABS, _scope(args))


def _publish_price_monitor(spark: SparkSession, args: Namespace) -> None:
    """Publish the price increase monitor and, optionally, its Excel workbooks."""
    price_monitor.run_price_raise_monitor(
        ParquetTables(spark, args.data), args.out, _scope(args)
    )
    if args.workbooks:
        export_daily_workbooks(
            spark, args.out, price_monitor.WORKBOOK_TABS, _scope(args)
        )


def _publish_process_monitor(spark: SparkSession, args: Namespace) -> None:
    """Publish the funnel, stage durations and stuck cases as of a given timestamp."""
    max_wait = timedelta(hours=args.max_wait_hours)
    run_process_monitor(ParquetTables(spark, args.data), args.out, args.as_of, max_wait)


def _write_process_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Write each day's funnel, stage durations and stuck case counts as an Excel workbook."""
    tables = ParquetTables(spark, args.data)
    max_wait = timedelta(hours=args.max_wait_hours)
    run_process_workbooks(tables, args.out, args.as_of, max_wait, _scope(args).days)


def _publish_wait_curves(spark: SparkSession, args: Namespace) -> None:
    """Publish completion and drop-off curves per stage, accounting for cases still waiting."""
    run_wait_curves(
        ParquetTables(spark, args.data), args.out, args.as_of, args.horizon_hours
    )


def _publish_case_forecast(spark: SparkSession, args: Namespace) -> None:
    """Publish outcome probabilities per open case and the backlog's expected payout count."""
    run_case_outlook(ParquetTables(spark, args.data), args.out, args.as_of)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile both ledgers up to a cut-off, and publish outcomes, breaks and control totals."""
    tables = ParquetTables(spark, args.data)
    reconciliation.run_reconciliation(tables, args.out, args.cut_off, args.tolerance)


def _reconcile_databases(spark: SparkSession, args: Namespace) -> None:
    """Extract both ledgers from their databases at the same cut-off, then reconcile and publish.

    Only the status map is read from the input directory.
    """
    reconciliation.run_database_reconciliation(
        *_databases_from_args(args, _LEDGER_DATABASES),
        ParquetTables(spark, args.data)["status_map"],
        args.out,
        args.cut_off,
        args.tolerance,
    )


def _write_reconciliation_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Write each day's reconciliation summary and breaks as an Excel workbook."""
    tables = ParquetTables(spark, args.data)
    reconciliation.run_reconciliation_workbooks(tables, args.out, _scope(args).days)


def _reconcile_checksums(spark: SparkSession, args: Namespace) -> None:
    """Compare the ledgers up to a cut-off using id range checksums and list mismatched rows."""
    span = Span(args.last_cut_off, args.cut_off)
    run_checksum_reconciliation(ParquetTables(spark, args.data), args.out, span)


def _bridge_totals(spark: SparkSession, args: Namespace) -> None:
    """Break down the daily difference between the ledgers' control totals by cause, to the cent."""
    run_total_bridge(ParquetTables(spark, args.data), args.out, args.cut_off)


def _fuzzy_match_entries(spark: SparkSession, args: Namespace) -> None:
    """Fuzzy-match ledger entries that have no id match, within date and amount tolerances."""
    ledgers = [
        ParquetTables(spark, args.data)[name] for name in reconciliation.LEDGER_TABLES
    ]
    matched_df = match_within_tolerance(*ledgers, args.days_apart, args.amount_apart)
    write_snapshots({"leftovers": matched_df}, args.out)


def _run_segment_search(spark: SparkSession, args: Namespace) -> None:
    """Publish conversion rates for segments of the given dimensions that meet the minimum size."""
    tables = ParquetTables(spark, args.data)
    search.run_segment_search(
        tables, args.out, args.along, args.min_applications, args.min_share
    )


def _publish_target_conversion(spark: SparkSession, args: Namespace) -> None:
    """Publish conversion rates for whitelisted customers who meet the profile criteria."""
    tables = ParquetTables(spark, args.data)
    run_target_segment_report(tables, args.out, args.lists, args.criteria, args.dims)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the backfill of the daily metrics."""
    backfill.run_backfill(ParquetTables(spark, args.data), args.out, args.days)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge pulls for the given days (default: all) into the current tables and status history."""
    tables = ParquetTables(spark, args.data)

    def get_batches(name: str) -> list[merges.Batch]:
        if not args.days:
            return merges.split_into_batches(tables[name], count=1)
        return [
            merges.get_nightly_batch(tables[name], day)
            for day in Scope.between(*args.days).days
        ]

    application_batches = get_batches("raw_application")
    merges.run_application_upsert(tables, args.out, application_batches)
    merges.run_drawdown_merge(tables, args.out, get_batches("raw_drawdown"))
    history.run_history_merge(spark, args.out, application_batches)


def _extract_applications(spark: SparkSession, args: Namespace) -> None:
    """Extract the application table from a database."""
    databases.run_application_extract(spark, _database_from_args(args), args.out)


def _extract_ledger(spark: SparkSession, args: Namespace) -> None:
    """Extract the ledger from a database up to a cut-off."""
    databases.run_ledger_extract(
        spark, _database_from_args(args), args.out, args.cut_off, args.ledger
    )


def _extract_legacy(spark: SparkSession, args: Namespace) -> None:
    """Extract legacy applications from a database into the shared schema."""
    status_map = StatusMap(ParquetTables(spark, args.data)["status_map"])
    databases.run_legacy_extract(spark, _database_from_args(args), args.out, status_map)


def _extract_query(spark: SparkSession, args: Namespace) -> None:
    """Push a query down to a database and extract its result in balanced range partitions."""
    split = BalancedSplit(args.split_by, args.ranges, args.tie_breaker)
    databases.run_query_extract(
        spark, _database_from_args(args), args.sql, args.schema, split, args.out
    )


def _run_live_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume the streaming query that maintains a live table.

    The payout totals stream also reads `customer_profile.parquet` and `tier_band.parquet` from the
    inbox directory.
    """
    table_cls = _LIVE_TABLES[args.table]
    static_tables = (
        [ParquetTables(spark, args.inbox)] if table_cls is PayoutTotals else []
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    table_cls(spark, args.out, *static_tables).follow(
        args.inbox, **trigger
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.save_to:
        result_df.write.mode("errorifexists").parquet(args.save_to)
    else:
        result_df.show(truncate=False)


_COMMANDS: dict[str, tuple[Action, Sequence[str]]] = {
    "nightly": (_run_nightly, (*_SCOPED_OPTIONS, "run-id", "pulled-on", "workbooks")),
    "nightly-increment": (
        _run_nightly_incremental,
        (*_PATH_OPTIONS, *_PULL_RANGE_OPTIONS, "workbooks"),
    ),
    "apply-pulls": (_apply_pulls, (*_PATH_OPTIONS, *_PULL_RANGE_OPTIONS)),
    "prove-balances": (_verify_balances, ("out", "days")),
    "compact-indexes": (_compact_indexes, ("out", "block-ids")),
    "database-report": (
        _publish_database_report,
        (*_SCOPED_OPTIONS, *_connection_option_names(_REPORT_DATABASES), "ranges"),
    ),
    "extract-applications": (_extract_applications, _CONNECTION_OPTIONS),
    "extract-ledger": (_extract_ledger, (*_CONNECTION_OPTIONS, "cut-off", "ledger")),
    "extract-legacy": (_extract_legacy, ("data", *_CONNECTION_OPTIONS)),
    "extract-query": (
        _extract_query,
        (*_CONNECTION_OPTIONS, "sql", "schema", *_PARTITION_OPTIONS),
    ),
    "credit-pull": _make_job_command(pulls.run_credit_pull, _SCOPED_OPTIONS),
    "drawdown-pull": _make_job_command(pulls.run_drawdown_pull, _SCOPED_OPTIONS),
    "validate": _make_job_command(pulls.run_validation, _PATH_OPTIONS),
    "land": _make_job_command(landing.run_counted_landing, _PATH_OPTIONS),
    "consolidate": _make_job_command(systems.run_consolidation, _PATH_OPTIONS),
    "merge": (_merge, (*_PATH_OPTIONS, "days")),
    "backfill": (_backfill, (*_PATH_OPTIONS, "days")),
    "publish-payouts": _make_job_command(
        restatement.run_first_publication, _SCOPED_OPTIONS
    ),
    "restate-payouts": _make_job_command(restatement.run_restatement, _SCOPED_OPTIONS),
    "reconcile": (_reconcile, (*_PATH_OPTIONS, "cut-off", "tolerance")),
    "reconcile-databases": (
        _reconcile_databases,
        (
            *_PATH_OPTIONS,
            *_connection_option_names(_LEDGER_DATABASES),
            "cut-off",
            "tolerance",
        ),
    ),
    "reconcile-checksums": (
        _reconcile_checksums,
        (*_PATH_OPTIONS, "cut-off", "last-cut-off"),
    ),
    "bridge-totals": (_bridge_totals, (*_PATH_OPTIONS, "cut-off")),
    "match-leftovers": (
        _fuzzy_match_entries,
        (*_PATH_OPTIONS, "days-apart", "amount-apart"),
    ),
    "reconciliation-workbooks": (
        _write_reconciliation_workbooks,
        (*_PATH_OPTIONS, "days"),
    ),
    "repair-ledgers": _make_job_command(run_ledger_repair, _PATH_OPTIONS),
    "certified-report": _make_job_command(run_certified_report, _SCOPED_OPTIONS),
    "risk-report": (_publish_risk_report, (*_SCOPED_OPTIONS, "workbooks")),
    "detail-report": _make_job_command(exports.run_detail_report, _SCOPED_OPTIONS),
    "monthly-workbooks": _make_job_command(
        exports.run_monthly_workbooks, _PATH_OPTIONS
    ),
    "price-monitor": (_publish_price_monitor, (*_SCOPED_OPTIONS, "workbooks")),
    "repricing-waves": _make_job_command(run_repricing_waves, _PATH_OPTIONS),
    "repricing-watch": _make_job_command(run_repricing_watch, _PATH_OPTIONS),
    "process-monitor": (
        _publish_process_monitor,
        (*_PATH_OPTIONS, "as-of", "max-wait-hours"),
    ),
    "process-workbooks": (
        _write_process_workbooks,
        (*_PATH_OPTIONS, "as-of", "max-wait-hours", "days"),
    ),
    "wait-curves": (_publish_wait_curves, (*_PATH_OPTIONS, "as-of", "horizon-hours")),
    "case-outlook": (_publish_case_forecast, (*_PATH_OPTIONS, "as-of")),
    "segment-search": (
        _run_segment_search,
        (*_PATH_OPTIONS, "along", "min-applications", "min-share"),
    ),
    "customers": _make_job_command(run_customer_master, _PATH_OPTIONS),
    "targets": (
        _publish_target_conversion,
        (*_PATH_OPTIONS, "lists", "criteria", "dims"),
    ),
    "applicant-sketches": _make_job_command(run_applicant_sketches, _SCOPED_OPTIONS),
    "live": (_run_live_stream, ("table", "inbox", "out", "every")),
    "query": (_run_query, ("name", "data", "save-to")),
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "creditloom", description="Consumer-lending jobs on Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run locally instead of via spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(action), description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{_get_docstring_summary(query)}")
    else:
        args.action(build_session(args.local_cores), args)
