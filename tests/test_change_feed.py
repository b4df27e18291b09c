"""Test that nightly change feed runs read only new data and match the result of a full load."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from creditloom.cli import main
from creditloom.operators.cleaning import validation_summary
from creditloom.plans.ingest.change_feed import ChangeFeed
from creditloom.plans.ingest.landing import run_counted_landing
from creditloom.plans.ingest.records import application_rules
from creditloom.plans.reports import incremental
from creditloom.plans.reports.incremental import IncrementalReport
from creditloom.scope import Span
from creditloom.sources.daily_table import DailyTable
from creditloom.sources.key_index import KeyIndex
from creditloom.sources.tables import ParquetTables
from creditloom.sources.versioned_table import VersionedTable
from tests.records import (
    FIRST,
    SECOND,
    applications,
    make_raw_applications,
    make_raw_drawdowns,
)
from tests.support import assert_rows, data_files, recorded_scans, rows_of

THIRD, QUIET = "2024-03-03", "2024-01-15"
NIGHTLY_SPANS = [
    Span(datetime(2024, 3, day), datetime(2024, 3, day + 1)) for day in (1, 2, 3)
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    first_extract = {"extracted_at": FIRST}
    third_extract = {"extracted_at": THIRD}
    version_2 = {"row_version": 2}
    source_dfs = {
        "credit_application": applications(spark, {"application_id": 50}),
        "raw_application": make_raw_applications(
            spark,
            first_extract,
            {"amount": "n/a", **first_extract},
            {"biz_date": QUIET, **version_2, **first_extract},
            {"application_id": 1, "biz_date": SECOND, **version_2},
            {"application_id": 2, **version_2},
            {"application_id": 3, "biz_date": QUIET, "amount": "7"},
            {"application_id": 9},
            {"application_id": 9, "status": "rejected", **version_2, **third_extract},
        ),
        "raw_drawdown": make_raw_drawdowns(
            spark,
            first_extract,
            {"application_id": 9, "draw_date": "2024/02/28", **first_extract},
            {"application_id": None, **first_extract},
            {"application_id": 50, **first_extract},
            {"drawdown_id": 4, "application_id": 50, "deleted": True, **version_2},
            {"drawdown_id": 1, "application_id": 2, **version_2, **third_extract},
        ),
    }
    folder = tmp_path_factory.mktemp("pulls")
    for name, df in source_dfs.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return ParquetTables(spark, str(folder))


@pytest.fixture(scope="module")
def nights(spark, tables, tmp_path_factory):
    """Run three nightly incremental loads.

    Return the report and, per run, the published dates, the Parquet scans and the files left
    in the `QUIET` partition.
    """
    folder = tmp_path_factory.mktemp("nights")
    report = IncrementalReport(spark, str(folder))
    run_results = []
    for span in NIGHTLY_SPANS:
        with recorded_scans(spark) as scans:
            published_dates = list(map(str, report.run(tables, span).days))
        partition_files = data_files(
            f"{folder}/records/applications/stored/biz_date={QUIET}"
        )
        run_results.append((published_dates, scans, partition_files))
    return report, *zip(*run_results)


def holdings(change_feed):
    feeds = (change_feed.applications, change_feed.drawdowns)
    return [
        rows_of(table.read())
        for feed in feeds
        for table in (feed.stored, feed.set_aside)
    ]


def test_incremental_runs_emit_expected_changes(nights):
    assert_rows(
        nights[0].records.changes().filter("run_no > 1").drop("run_no"),
        [
            ("CREDIT", 1, 2, "STORED", SECOND, "100.00", "STORED", FIRST, "100.00"),
            ("CREDIT", 2, 2, "STORED", FIRST, "100.00", "QUARANTINED", FIRST, None),
            ("CREDIT", 9, 1, "STORED", FIRST, "100.00", None, None, None),
            (
                "DRAWDOWN",
                2,
                1,
                "STORED",
                "2024-02-28",
                "10.00",
                "WAITING",
                "2024-02-28",
                "10.00",
            ),
            ("DRAWDOWN", 4, 2, "DELETED", FIRST, "10.00", "STORED", FIRST, "10.00"),
        ],
    )


def test_first_run_records_expected_control_totals(nights):
    controls_df = nights[0].records.controls().filter("run_no = 1 AND found > 0")
    assert_rows(
        controls_df.select("feed", "control", "checked", "found", "found_amount"),
        [
            ("CREDIT", "STORED", 3, 2, "200.00"),
            ("CREDIT", "QUARANTINED", 3, 1, "0.00"),
            ("CREDIT", "amount_positive", 3, 1, "0.00"),
            ("DRAWDOWN", "STORED", 4, 2, "20.00"),
            ("DRAWDOWN", "WAITING", 4, 2, "20.00"),
            ("DRAWDOWN", "application_known", 4, 2, "20.00"),
        ],
    )


def test_incremental_run_reads_only_new_extract_and_skips_unchanged_partitions(nights):
    _, _, scans, partition_files = nights
    assert partition_files[0] == partition_files[2]
    for table in ("raw_application.parquet", "raw_drawdown.parquet"):
        table_scans = [scan for scan in scans[1] if table in scan]
        assert 1 <= len(table_scans) <= 2
        assert all(
            "GreaterThanOrEqual(extracted_at,2024-03-02" in scan for scan in table_scans
        )


def test_republishes_only_changed_dates(nights):
    report, published_dates, *_ = nights
    # The third run reassigns a drawdown away from an application dated SECOND.
    assert published_dates == (
        [QUIET, FIRST],
        ["2024-02-28", FIRST, SECOND],
        [FIRST, SECOND],
    )
    assert_rows(
        report.conversion().select(
            "biz_date", "applications", "approved", "drawn", "drawn_amount"
        ),
        [
            (QUIET, 1, 1, 0, "0.00"),
            (FIRST, 2, 1, 1, "10.00"),
            (SECOND, 1, 1, 0, "0.00"),
        ],
    )


def test_replaying_completed_run_is_a_no_op(spark, tables, nights):
    with recorded_scans(spark) as scans:
        assert nights[0].run(tables, NIGHTLY_SPANS[1]).days == ()
        assert nights[0].records.apply(tables, NIGHTLY_SPANS[1]) == 2
    assert scans == []


def test_failed_publish_resumes_without_double_counting(
    spark, tables, out, monkeypatch
):
    command = [
        "nightly-increment",
        f"--data={tables.folder}",
        f"--out={out}",
        "--workbooks",
    ]
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(incremental, "write_report_bundle", lambda *_: 1 / 0)
        main([*command, "--pulled-before", SECOND])
    main([*command, "--pulled-before", SECOND])
    conversion_df = (
        IncrementalReport(spark, out).conversion().select("biz_date", "drawn_amount")
    )
    assert_rows(conversion_df, [(QUIET, "0.00"), (FIRST, "10.00")])
    assert len(list(Path(out).glob("report/workbooks/files/*.xlsx"))) == 2


def test_index_compaction_retains_only_current_entries(spark, tables, nights, out):
    shutil.copytree(Path(nights[0].report_folder).with_name("records"), out)
    change_feed = ChangeFeed(spark, out)
    ids_df = spark.range(10).toDF("drawdown_id")
    current_entries = rows_of(change_feed.drawdowns.current(ids_df))
    assert change_feed.drawdowns.index.find(ids_df).count() > current_entries.total()
    main(["compact-indexes", "--out", out])
    # This span overlaps the completed nightly runs, so it produces no changes.
    main(
        ["apply-pulls", "--data", tables.folder, "--out", out, "--pulled-before", THIRD]
    )
    assert rows_of(change_feed.drawdowns.index.find(ids_df)) == current_entries
    assert (
        len(change_feed.runs()) == 4
        and change_feed.changes().filter("run_no = 4").isEmpty()
    )


def test_full_load_matches_incremental_loads(spark, tables, nights, out):
    change_feed = ChangeFeed(spark, out)
    change_feed.apply(tables, Span())
    assert holdings(change_feed) == holdings(nights[0].records)


def test_out_of_order_spans_converge_after_failure_and_retry(
    spark, tables, nights, out, monkeypatch
):
    change_feed = ChangeFeed(spark, out)
    change_feed.apply(tables, Span(start=NIGHTLY_SPANS[1].start))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(DailyTable, "_swap_in", lambda *_: 1 / 0)
        change_feed.apply(tables, NIGHTLY_SPANS[0])
    assert len(change_feed.runs()) == 1
    assert ChangeFeed(spark, out).apply({}, NIGHTLY_SPANS[0]) == 2
    assert holdings(change_feed) == holdings(nights[0].records)


def test_handles_boundary_ids_and_dates(spark, out):
    versions = [(-(2**63), "00010101", FIRST), (2**63 - 1, "1582/10/10", FIRST)]
    versions += [(-(2**63), "9999-12-31", SECOND), (2**63 - 1, "00010101", SECOND)]
    raw_rows = [
        dict(zip(("application_id", "biz_date", "extracted_at"), version))
        for version in versions
    ]
    tables = {
        "credit_application": applications(spark),
        "raw_drawdown": make_raw_drawdowns(spark),
    }
    tables["raw_application"] = make_raw_applications(spark, *raw_rows)
    change_feed = ChangeFeed(spark, out)
    for span in NIGHTLY_SPANS[:2]:
        change_feed.apply(tables, span)
    stored_df = change_feed.applications.stored.read().select(
        "application_id", "biz_date"
    )
    assert_rows(stored_df, [(-(2**63), "9999-12-31"), (2**63 - 1, "0001-01-01")])


def test_index_lookup_reads_only_partitions_of_requested_keys(spark, out):
    index = KeyIndex(spark, out, "id", block_ids=100, shelves=8)
    index.add(spark.range(-300, 2000).withColumn("note", F.lit("old")))
    index.add(spark.range(150, 151).withColumn("note", F.lit("new")))
    matched_df = index.find(spark.range(150, 2200, 900))
    assert_rows(matched_df, [(150, "old"), (150, "new"), (1050, "old"), (1950, "old")])
    assert {Path(file).parent.name[-1] for file in matched_df.inputFiles()} == {
        "1",
        "2",
        "3",
    }
    assert index.find(spark.range(0)).collect() == []
    with pytest.raises(FileExistsError):
        KeyIndex(spark, out, "id").add(matched_df)


def test_counts_observed_during_write_match_validation_summary(
    spark, awkward_folder, out
):
    with recorded_scans(spark) as scans:
        controls_df = run_counted_landing(ParquetTables(spark, awkward_folder), out)
    assert len(scans) == 2
    rules = application_rules()
    written_df = VersionedTable(spark, f"{out}/raw_application").read()
    rule_counts_df = controls_df.filter("source_table = 'raw_application'").filter(
        F.col("control").isin(*rules)
    )
    expected = rows_of(validation_summary(written_df, rules))
    assert rows_of(rule_counts_df, "control", "checked", "found", "share") == expected
