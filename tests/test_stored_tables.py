"""Tests for reruns, replays and failures in daily tables, versioned tables and report bundles."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from creditloom import runtime
from creditloom.operators.rows import latest_per_key
from creditloom.scope import Scope
from creditloom.sources.bundle import Sheet, get_manifest_table, write_report_bundle
from creditloom.sources.daily_table import DailyTable
from creditloom.sources.files import TABLE_FILE
from creditloom.sources.journal import Journal
from creditloom.sources.versioned_table import VersionedTable
from tests.support import assert_rows, data_files, make_df, physical_plan

SCHEMA = "product string, day date, amount int"
FIRST, SECOND = "2024-03-01", "2024-03-02"
STORED = [("A", FIRST, 1), ("B", FIRST, 2), (None, FIRST, 3), ("A", SECOND, 4)]
FIRST_DAY = Scope([date(2024, 3, 1)])
WRITE_ERRORS = (PySparkException, Py4JJavaError)


def inject_failure(rows):
    """Add a division by zero so that the DataFrame fails when evaluated."""
    return rows.repartition(2).withColumn("amount", (F.col("amount") / 0).cast("int"))


@pytest.fixture(params=[False, True], ids=["by day", "by month"])
def daily(spark, out, request):
    table = DailyTable(spark, out, "day", by_month=request.param)
    table.replace(make_df(spark, SCHEMA, STORED))
    return table


def test_rerun_overwrites_only_days_in_scope(spark, daily):
    rerun_df = make_df(spark, SCHEMA, [("A", FIRST, 9), ("A", SECOND, 9)])
    for _ in range(2):
        daily.replace(rerun_df, FIRST_DAY)
        assert_rows(daily.read(), [("A", FIRST, 9), ("A", SECOND, 4)])


def test_empty_rerun_clears_days_in_scope(spark, daily):
    daily.replace(make_df(spark, SCHEMA, []), FIRST_DAY)
    assert_rows(daily.read(), STORED[3:])
    daily.replace(make_df(spark, SCHEMA, []))
    assert_rows(daily.read(), [])


def test_product_rerun_preserves_other_and_null_products(spark, daily):
    daily.replace(make_df(spark, SCHEMA, []), Scope(products=["A"]))
    assert_rows(daily.read(), STORED[1:3])


def test_null_date_rows_are_in_scope_for_every_run(spark, daily):
    daily.replace(make_df(spark, SCHEMA, [("A", None, 7)]), FIRST_DAY)
    daily.replace(make_df(spark, SCHEMA, [("A", None, 8)]), Scope([date(2024, 6, 1)]))
    assert_rows(daily.read(), [("A", None, 8), ("A", SECOND, 4)])


def test_read_returns_only_days_in_scope(daily):
    assert_rows(daily.read(FIRST_DAY), STORED[:3])
    assert_rows(daily.read(Scope([date(2020, 1, 1)])), [])


def test_failed_rerun_preserves_existing_data(spark, daily):
    with pytest.raises(WRITE_ERRORS):
        daily.replace(inject_failure(make_df(spark, SCHEMA, STORED)), FIRST_DAY)
    assert_rows(daily.read(), STORED)


def test_retry_after_interrupted_partition_overwrite_preserves_other_days(
    spark, tmp_path, monkeypatch
):
    table = DailyTable(spark, str(tmp_path), "day", by_month=True)
    table.replace(make_df(spark, SCHEMA, STORED))
    rerun_df = make_df(spark, SCHEMA, [("A", FIRST, 9)])

    def truncate_partition_and_crash(rows):
        rows.limit(0).write.parquet(f"{tmp_path}/filed_month={FIRST}", "overwrite")
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(table, "_overwrite_folders", truncate_partition_and_crash)
        table.replace(rerun_df, FIRST_DAY)
    table.replace(rerun_df, FIRST_DAY)
    assert_rows(table.read(), [("A", FIRST, 9), ("A", SECOND, 4)])


def test_other_partitions_are_untouched_and_readable_as_plain_parquet(spark, out):
    table = DailyTable(spark, out, "day")
    table.replace(make_df(spark, SCHEMA, STORED))
    files_before = data_files(f"{out}/day={SECOND}")
    table.replace(make_df(spark, SCHEMA, []), FIRST_DAY)
    assert data_files(f"{out}/day={SECOND}") == files_before
    assert_rows(spark.read.parquet(out), [("A", 4, SECOND)])


def test_replace_rejects_directory_with_unmanaged_files(spark, tmp_path):
    unmanaged_file = tmp_path / f"day={FIRST}" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        DailyTable(spark, str(tmp_path), "day").replace(make_df(spark, SCHEMA, STORED))
    assert unmanaged_file.read_text() == "keep"


def test_interrupted_table_initialization_does_not_block_next_run(spark, tmp_path):
    (tmp_path / TABLE_FILE).touch()
    written_df = VersionedTable(spark, str(tmp_path)).replace(
        make_df(spark, SCHEMA, STORED)
    )
    assert_rows(written_df, STORED)


def test_table_reopens_with_stored_layout_and_rejects_other_layouts(spark, daily, out):
    assert_rows(DailyTable.open(spark, out).read(FIRST_DAY), STORED[:3])
    for mismatched_table in (
        DailyTable(spark, out, "another_day"),
        VersionedTable(spark, out),
    ):
        with pytest.raises(FileExistsError):
            mismatched_table.replace(make_df(spark, SCHEMA, STORED))


def latest_per_product(rows):
    return latest_per_key(rows, ["product"], ["day"])


def test_merge_is_idempotent_across_restarts(spark, out):
    assert VersionedTable(spark, out).merge("first", make_df(spark, SCHEMA, STORED))
    reopened_table = VersionedTable(spark, out)
    reopened_table.compact()
    assert not reopened_table.merge("first", make_df(spark, SCHEMA, STORED))
    assert_rows(reopened_table.read(), STORED)


def test_failed_merge_preserves_previous_version_and_can_be_retried(spark, out):
    table = VersionedTable(spark, out, latest_per_product)
    table.replace(make_df(spark, SCHEMA, STORED[:3]))
    update_df = make_df(spark, SCHEMA, STORED[3:])
    with pytest.raises(WRITE_ERRORS):
        table.merge("update", inject_failure(update_df))
    assert_rows(table.read(), STORED[:3])
    assert table.merge("update", update_df)
    assert_rows(table.read(), STORED[1:])


def test_batches_are_compacted_only_when_larger_than_snapshot(spark, out):
    table = VersionedTable(spark, out, latest_per_product, compact_every=2)
    for i, row in enumerate(STORED[:2]):
        table.merge(f"small-{i}", make_df(spark, SCHEMA, [row]))
    assert len(table.superseded_folders()) == 2

    table.replace(
        make_df(spark, SCHEMA, [(f"product {n}", FIRST, n) for n in range(5000)])
    )
    superseded_before = table.superseded_folders()
    for i, row in enumerate(STORED[:2]):
        table.merge(f"later-{i}", make_df(spark, SCHEMA, [row]))
    assert table.superseded_folders() == superseded_before
    assert table.read().count() == 5002


def test_read_after_small_batch_resolves_only_affected_keys(spark, out):
    def deduplicate_and_mark(rows):
        return latest_per_product(rows).withColumn("amount", -F.abs("amount"))

    table = VersionedTable(spark, out, deduplicate_and_mark, ["product"])
    table.replace(make_df(spark, SCHEMA, STORED[:3]))
    table.merge("update", make_df(spark, SCHEMA, [(None, SECOND, 8), ("C", SECOND, 9)]))
    assert_rows(table.read(), [*STORED[:2], (None, SECOND, -8), ("C", SECOND, -9)])
    assert "BroadcastHashJoin LeftAnti" in physical_plan(table.read())


def test_reading_missing_table_raises(spark, out):
    for table in (VersionedTable(spark, out), DailyTable(spark, out, "day")):
        assert not table.exists()
        with pytest.raises(FileNotFoundError):
            table.read()


def test_journal_preserves_order_and_rejects_path_characters(spark, out):
    for step in ("zebra", "apple"):
        Journal(spark, out).record(step, note=step.upper())
    assert list(Journal(spark, out).steps().items()) == [
        ("zebra", "ZEBRA"),
        ("apple", "APPLE"),
    ]
    with pytest.raises(ValueError):
        Journal(spark, out).record("../escape")


def sheets(rows):
    return [
        Sheet("a", rows.filter("product = 'A'"), "day", "amount", is_detail=True),
        Sheet("b", rows.filter("product = 'B'"), "day"),
    ]


def test_manifest_lists_empty_sheets_and_updates_on_rerun(spark, out):
    second_day_rows = [(SECOND, "a", 1, 1, "4.00"), (SECOND, "b", 2, 0, "0.00")]
    manifest_df = write_report_bundle(sheets(make_df(spark, SCHEMA, STORED)), out)
    assert_rows(
        manifest_df,
        [(FIRST, "a", 1, 1, "1.00"), (FIRST, "b", 2, 1, "0.00"), *second_day_rows],
    )

    rerun_df = make_df(spark, SCHEMA, STORED[2:3])
    write_report_bundle(sheets(rerun_df), out, FIRST_DAY, rerun_df.select("day"))
    assert_rows(
        get_manifest_table(spark, out).read(),
        [(FIRST, "a", 1, 0, "0.00"), (FIRST, "b", 2, 0, "0.00"), *second_day_rows],
    )


def test_manifest_excludes_day_that_failed_to_publish(spark, out):
    df = make_df(spark, SCHEMA, STORED)
    write_report_bundle(sheets(df), out)
    with pytest.raises(WRITE_ERRORS):
        write_report_bundle(sheets(inject_failure(df)), out, FIRST_DAY)
    assert_rows(
        get_manifest_table(spark, out).read().select("report_date"), [(SECOND,)] * 2
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = runtime.materialize(make_df(spark, SCHEMA, STORED), "example")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(checkpoint_dir).name in Path(file).parts
        for file in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, STORED)
