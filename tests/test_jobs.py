"""Tests for job side outputs and behavior on reruns, interruptions and invalid input."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from creditloom.plans.ingest import pulls
from creditloom.plans.pricing.monitor import run_price_raise_monitor
from creditloom.plans.process.monitor import run_process_monitor
from creditloom.plans.reconcile import repair
from creditloom.plans.reconcile.certificate import run_certified_report
from creditloom.plans.reconcile.report import (
    run_database_reconciliation,
    run_reconciliation,
)
from creditloom.plans.reports.nightly import NightlyRun, MissingRecordsError
from creditloom.plans.segments import whitelists
from creditloom.plans.upkeep import backfill, history, merges, restatement
from creditloom.scope import Scope
from creditloom.sources.tables import ParquetTables
from creditloom.sources.versioned_table import VersionedTable
from tests.records import (
    FIRST,
    SECOND,
    applications,
    drawdowns,
    make_raw_applications,
    make_raw_drawdowns,
)
from tests.support import assert_rows, data_files, make_df, rows_of, table

SECOND_DAY = Scope([date(2024, 3, 2)])


def test_invalid_latest_version_is_quarantined_until_corrected(spark, out):
    versions = [{}, {"biz_date": SECOND}]
    versions += [
        {"application_id": 2, "row_version": 2, "biz_date": SECOND, "amount": "1,200"}
    ]
    store = pulls.run_credit_pull(
        {"raw_application": make_raw_applications(spark, *versions)}, out
    )
    assert_rows(store.applications.read().select("application_id"), [(1,)])
    quarantined_df = store.quarantined_applications.read().select(
        "raw.amount", "failed_rules"
    )
    assert_rows(quarantined_df, [("1,200", ("amount_positive",))])

    corrected_row = {"application_id": 2, "row_version": 3, "biz_date": SECOND}
    correction_df = make_raw_applications(spark, corrected_row)
    pulls.run_credit_pull({"raw_application": correction_df}, out, SECOND_DAY)
    assert_rows(
        store.applications.read().select("application_id", "row_version"),
        [(1, 1), (2, 3)],
    )
    assert store.quarantined_applications.read().isEmpty()


@pytest.fixture
def extracts(spark):
    return {
        "raw_application": make_raw_applications(
            spark, {}, {"product": "b"}, {"biz_date": "never"}
        ),
        "raw_drawdown": make_raw_drawdowns(
            spark, {}, {"deleted": True}, {"amount": "0"}
        ),
    }


def test_nightly_run_resumes_at_first_incomplete_stage(spark, extracts, out):
    def make_run():
        return NightlyRun(
            spark, extracts, out, "night-1", Scope([date(2024, 3, 1)], ["A"])
        )

    assert make_run().execute(stop_after="store_applications") == ["store_applications"]
    assert not Path(out, "report").exists()
    assert make_run().execute() == ["store_drawdowns", "check_completeness", "publish"]
    assert make_run().execute() == []
    published_df = (
        make_run().conversion().select("product", "applications", "drawn_amount")
    )
    assert_rows(published_df, [("A", 1, "10.00")])
    assert make_run().store.quarantined_applications.read().count() == 1


def test_nightly_run_does_not_publish_when_records_are_missing(spark, extracts, out):
    nightly_run = NightlyRun(spark, extracts, out, "night-1")
    nightly_run.execute(stop_after="store_drawdowns")
    nightly_run.store.voided_drawdowns.replace(
        nightly_run.store.voided_drawdowns.read().limit(0)
    )
    with pytest.raises(MissingRecordsError):
        nightly_run.execute()
    assert not Path(out, "report").exists()


def test_price_raise_monitor_uses_history_outside_report_dates(spark, out):
    rates = [{"annual_rate": "0.12"}, {"annual_rate": "0.3", "status": "REJECTED"}]
    rates += [
        {"annual_rate": rate, "biz_date": SECOND} for rate in ("0.18", "0.18", "0.15")
    ]
    tables = {
        "credit_application": applications(spark, *rates),
        "drawdown": drawdowns(spark),
    }
    summary_df = run_price_raise_monitor(tables, out, SECOND_DAY)
    assert_rows(summary_df, [(SECOND, "A", 3, 3, 1, 1, 1 / 3, 600.0)])
    raised_df = spark.read.parquet(f"{out}/raised_applications")
    assert_rows(
        raised_df.select("previous_rate", "annual_rate"), [("0.120000", "0.180000")]
    )


def test_process_monitor_enforces_stage_order_and_ignores_events_after_as_of(
    spark, out
):
    log = [
        (1, "REVIEW", 9),
        (1, "APPLY", 10),
        (1, "SIGN", 11),
        (1, "ERROR", 11),
        (1, "REVIEW", 19),
    ]
    log += [(2, "APPLY", 10), (2, "REVIEW", 17)]
    events = [
        {
            "event_id": n,
            "case_id": case_id,
            "stage": stage,
            "ts": datetime(2024, 3, 1, hour),
        }
        for n, (case_id, stage, hour) in enumerate(log)
    ]
    tables = {"process_event": table(spark, "process_event", events)}
    as_of = datetime(2024, 3, 1, 18)
    assert run_process_monitor(tables, out, as_of)["stuck_cases"].isEmpty()
    sheets = run_process_monitor(tables, out, as_of, max_wait=timedelta(hours=1))
    assert_rows(
        sheets["funnel"].select("stage_no", "cases"), [(1, 2), (2, 1), (3, 0), (4, 0)]
    )
    assert_rows(
        sheets["stage_durations"], [(FIRST, "REVIEW", 1, 25200.0, 25200.0, 25200)]
    )
    assert_rows(sheets["stuck_cases"], [(1, "APPLY", f"{FIRST} 10:00:00", 28800, 1)])


@pytest.fixture
def ledgers(spark):
    """Ledgers with two offsetting errors and a third application posted a day late on the right side."""
    defaults = dict(product="A", biz_date=FIRST, amount=100, posted_at=FIRST)
    right_rows = [{"amount": 105}, {"amount": 95}, {"posted_at": SECOND}]
    right_rows = [
        {"application_id": n, "status_code": "20", **row}
        for n, row in enumerate(right_rows, 1)
    ]
    left_rows = [{"application_id": n, "status": "APPROVED"} for n in (1, 2, 3)]
    return {
        "credit_application": applications(spark, {}, {}, {"biz_date": SECOND}),
        "ledger_left": table(spark, "ledger_left", left_rows, **defaults),
        "ledger_right": table(spark, "ledger_right", right_rows, **defaults),
        "status_map": make_df(
            spark, "status_code string, status string", [("20", "APPROVED")]
        ),
    }


def test_reconciliation_lists_duplicate_key_rows_from_both_sides(ledgers, out):
    left_df = ledgers["ledger_left"]
    duplicate_df = left_df.filter("application_id = 3").withColumn(
        "status", F.lit("REJECTED")
    )
    ledgers["ledger_left"] = left_df.union(duplicate_df).union(duplicate_df)
    assert_rows(
        run_reconciliation(ledgers, out)["repeated_entries"].select(
            "side", "status", "copies"
        ),
        [("LEFT", "APPROVED", 1), ("LEFT", "REJECTED", 2), ("RIGHT", "APPROVED", 1)],
    )


def test_ledger_repair_audits_replaced_rows_and_is_idempotent(spark, ledgers, out):
    left_df = ledgers["ledger_left"]
    corrupted_id = F.when(F.col("application_id") < 3, F.lit(1).cast("bigint"))
    ledgers["ledger_left"] = left_df.withColumn("application_id", corrupted_id)
    corrections_df = repair.run_ledger_repair(ledgers, out)
    assert_rows(
        corrections_df.select("side", "application_id", "action", "amount_change"),
        [
            ("LEFT", None, "SET_ASIDE", "-100.00"),
            ("LEFT", 1, "COLLAPSE", "-100.00"),
            ("LEFT", 2, "INSERT", "100.00"),
            ("LEFT", 3, "INSERT", "100.00"),
            ("RIGHT", 1, "UPDATE", "-5.00"),
            ("RIGHT", 2, "UPDATE", "5.00"),
        ],
    )
    audit_df = VersionedTable(spark, f"{out}/audit").read().select("side", "amount")
    assert_rows(
        audit_df, [("LEFT", "100.00")] * 3 + [("RIGHT", "105.00"), ("RIGHT", "95.00")]
    )
    repaired_df = VersionedTable(spark, f"{out}/copies/ledger_left").read()
    assert repair.corrections(repaired_df, ledgers["credit_application"]).isEmpty()
    reapplied_df, _ = repair.apply_corrections(
        repaired_df, corrections_df.filter("side = 'LEFT'")
    )
    assert rows_of(reapplied_df) == rows_of(repaired_df)


def test_offsetting_errors_prevent_certification(spark, ledgers, out):
    report_df = run_certified_report(ledgers, out)
    assert_rows(
        report_df.select("biz_date", "certified"), [(FIRST, False), (SECOND, True)]
    )
    unconfirmed_df = spark.read.parquet(f"{out}/unconfirmed").select(
        "application_id", "disagreeing"
    )
    assert_rows(unconfirmed_df, [(1, ("RIGHT",)), (2, ("RIGHT",))])


def test_upsert_ignores_stale_invalid_and_replayed_records(spark, out):
    updates_df = make_raw_applications(
        spark,
        {"row_version": 2, "amount": "1"},
        {"row_version": 3, "amount": "2", "product": " "},
        {"row_version": 3, "amount": "n/a"},
        {"amount": "4"},
    )
    batches = [
        merges.Batch("monday", updates_df),
        merges.Batch("monday-again", updates_df),
    ]
    tables = {"credit_application": applications(spark, {}, {}, {})}
    merges.run_application_upsert(tables, out, batches[:1]).table.compact()
    target = merges.run_application_upsert(tables, out, batches)
    assert_rows(
        target.read().select("application_id", "product", "amount", "action"),
        [
            (1, "A", "100.00", "KEPT"),
            (2, None, "2.00", "UPDATED"),
            (3, "A", "100.00", "KEPT"),
            (4, "A", "4.00", "INSERTED"),
        ],
    )
    assert_rows(target.quarantine.read().select("application_id"), [(3,)])


def test_late_arriving_stale_version_does_not_restore_voided_drawdown(spark, out):
    tables = {"drawdown": drawdowns(spark, {}, {})}
    void_batch = merges.Batch(
        "void", make_raw_drawdowns(spark, {"row_version": 5, "deleted": True})
    )
    late_batch = merges.Batch(
        "late", make_raw_drawdowns(spark, {"row_version": 4, "load_id": 9})
    )
    merges.run_drawdown_merge(tables, out, [void_batch]).table.compact()
    target = merges.run_drawdown_merge(tables, out, [void_batch, late_batch])
    assert_rows(target.read().select("drawdown_id"), [(2,)])
    assert target.table.applied_batches() == ["void", "late"]


def test_late_arriving_versions_split_and_merge_status_periods(spark, out):
    def merge_batch(name, *versions):
        rows = [
            dict(application_id=1, row_version=v, status=s, load_id=n)
            for v, s, n in versions
        ]
        batch = merges.Batch(name, make_raw_applications(spark, *rows))
        periods_df = history.run_history_merge(spark, out, [batch]).read()
        return periods_df.select("from_version", "until_version", "status", "versions")

    assert_rows(
        merge_batch("first", (1, "open", 1), (3, " OPEN", 2)), [(1, None, "OPEN", 2)]
    )
    split_periods = [(1, 2, "OPEN", 1), (2, 3, None, 1), (3, None, "OPEN", 1)]
    assert_rows(merge_batch("late", (2, "", 3)), split_periods)
    assert_rows(merge_batch("repulled", (2, "open", 4)), [(1, None, "OPEN", 3)])


def test_resumed_backfill_skips_completed_months_and_reprocesses_partial_month(
    spark, awkward_folder, out
):
    tables = ParquetTables(spark, awkward_folder)
    date_range = (date(2024, 2, 15), date(2024, 4, 29))
    partial_table = backfill.run_backfill(
        tables, out, date_range, stop_after=date(2024, 3, 9)
    )
    assert partial_table.read().agg(F.max("report_date")).first()[0] == date(2024, 3, 9)
    february_path, march_path = (
        f"{out}/daily_figures/report_date={day}" for day in ("2024-02-29", FIRST)
    )
    files_before = data_files(february_path), data_files(march_path)

    resumed_df = backfill.run_backfill(tables, out, date_range).read()
    expected_df = Scope.between(*date_range).select(
        backfill.daily_figures(tables), "report_date"
    )
    assert rows_of(resumed_df) == rows_of(expected_df)
    assert data_files(february_path) == files_before[0]
    assert data_files(march_path) != files_before[1]


def test_restatement_rewrites_only_partitions_with_late_bookings(spark, out):
    tables = {
        "drawdown": drawdowns(
            spark,
            {"booked_at": "2024-03-02 05:59:59.999999"},
            {"draw_date": SECOND, "booked_at": "2024-03-03 06:00:00"},
            {"draw_date": SECOND, "booked_at": SECOND, "product": "B"},
        )
    }
    payouts = restatement.run_first_publication(tables, out)
    on_time_rows = [(FIRST, "A", 1, "10.00"), (SECOND, "B", 1, "10.00")]
    assert_rows(payouts.read(), on_time_rows)
    files_before = data_files(f"{out}/daily_payouts/draw_date={FIRST}")

    restatements_df = restatement.run_restatement(tables, out)
    assert_rows(
        restatements_df.select("draw_date", "product", "correction"),
        [(SECOND, "A", "10.00")],
    )
    assert_rows(payouts.read(), [*on_time_rows, (SECOND, "A", 1, "10.00")])
    assert data_files(f"{out}/daily_payouts/draw_date={FIRST}") == files_before


@pytest.mark.parametrize(("mode", "kept"), [("keep", [1]), ("drop", [2, 3])])
def test_overlapping_whitelists_do_not_duplicate_rows_or_match_null_keys(
    spark, mode, kept
):
    applications_df = applications(spark, {}, {"customer_id": 2}, {"customer_id": None})
    entries = [{"customer_id": 1}, {"customer_id": 1, "list_name": "pilot"}, {}]
    whitelist_df = table(spark, "whitelist", entries, list_name="target")
    filtered_df = whitelists.match_whitelist(applications_df, whitelist_df, mode)
    assert sorted(row.application_id for row in filtered_df.collect()) == kept


def test_target_report_groups_by_dimensions_and_validates_criteria(
    spark, awkward_folder, out
):
    tables = ParquetTables(spark, awkward_folder)
    criteria = [{"column": "risk_tier", "equals": "UNTIERED"}]
    report_df = whitelists.run_target_segment_report(
        tables, out, ["target"], criteria, ["risk_tier"]
    )
    assert_rows(report_df.select("risk_tier"), [("UNTIERED",)])
    misspelled_criteria = [{"column": "risk_teir", "equals": "T1"}]
    with pytest.raises(ValueError, match="unknown column"):
        whitelists.run_target_segment_report(
            tables, out, ["target"], misspelled_criteria
        )
