"""Test that incremental nightly runs into one folder match a full run over the same extracts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from creditloom.plans.ingest import pulls
from creditloom.plans.ingest.feeds import scope_of_pull
from creditloom.plans.reports.nightly import (
    WORKBOOK_TABS,
    NightlyRun,
    MissingRecordsError,
)
from creditloom.scope import Scope
from creditloom.sources.daily_table import DailyTable
from creditloom.sources.tables import ParquetTables
from tests.records import (
    FIRST,
    SECOND,
    applications,
    make_raw_applications,
    make_raw_drawdowns,
)
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    recorded_scans,
    rows_of,
    sample_folder,
    settings,
)

THIRD = "2024-03-03"
RAW_TABLES = ("raw_application", "raw_drawdown")


def make_march_scope(day, products=None):
    return Scope([date(2024, 3, day)], products)


def collect_all_outputs(run):
    store, folder = run.store, run.report_folder
    names = (*WORKBOOK_TABS, "manifest")
    report_dfs = [
        DailyTable.open(run.spark, f"{folder}/{name}").read() for name in names
    ]
    return list(
        map(rows_of, [store.all_applications(), store.all_drawdowns(), *report_dfs])
    )


def test_incremental_runs_match_full_run_with_updates_invalid_date_and_delete(
    spark, tmp_path
):
    second_version = {"row_version": 2}
    raw_tables = {
        "raw_application": make_raw_applications(
            spark,
            *[{"extracted_at": FIRST}] * 4,
            {"application_id": 1, "biz_date": SECOND, **second_version},
            {"application_id": 2, "product": "b", **second_version},
            {"application_id": 3, "biz_date": "20240230", **second_version},
        ),
        "raw_drawdown": make_raw_drawdowns(
            spark,
            *[{"extracted_at": FIRST}] * 2,
            {"drawdown_id": 1, "draw_date": SECOND, **second_version},
            {"drawdown_id": 2, "deleted": True, **second_version},
            {"application_id": 4, "draw_date": THIRD, "extracted_at": THIRD},
        ),
    }
    for day in map(date.fromisoformat, (FIRST, SECOND, THIRD)):
        as_of_tables = {
            name: raw_df.filter(F.col("extracted_at") <= day)
            for name, raw_df in raw_tables.items()
        }
        run = NightlyRun(
            spark,
            as_of_tables,
            f"{tmp_path}/each",
            str(day),
            scope_of_pull(as_of_tables, day),
        )
        run.execute(stop_after="store_drawdowns")
        run.execute()
    # The last extract contains only a drawdown for an application from the first day.
    assert (run.scope, run.published_scope()) == (
        make_march_scope(3),
        make_march_scope(1) | make_march_scope(3),
    )

    full_run = NightlyRun(spark, raw_tables, f"{tmp_path}/full", "all")
    full_run.execute()
    assert collect_all_outputs(run) == collect_all_outputs(full_run)


@pytest.mark.parametrize(
    ("change", "rerun", "stored"),
    [
        ({"biz_date": SECOND}, make_march_scope(2), [(SECOND, "A")]),
        ({"biz_date": SECOND}, make_march_scope(1), [(SECOND, "A")]),
        ({"product": " "}, make_march_scope(1, ["A"]), [(FIRST, None)]),
        ({"biz_date": "20240230"}, make_march_scope(2), []),
    ],
    ids=["moved in", "moved out", "lost its product", "lost its date"],
)
def test_incremental_load_moves_updated_application_between_partitions(
    spark, out, change, rerun, stored
):
    pulls.run_credit_pull({"raw_application": make_raw_applications(spark, {})}, out)
    versions_df = make_raw_applications(
        spark, {}, {"application_id": 1, "row_version": 2, **change}
    )
    store = pulls.run_credit_pull({"raw_application": versions_df}, out, rerun)
    assert_rows(store.applications.read().select("biz_date", "product"), stored)
    assert_rows(
        store.all_applications().select("application_id", "row_version"), [(1, 2)]
    )


def test_drawdown_date_change_does_not_create_duplicate(spark, out):
    tables = {"credit_application": applications(spark, {})}
    tables["raw_application"] = make_raw_applications(spark)
    tables["raw_drawdown"] = make_raw_drawdowns(spark, {})
    pulls.run_drawdown_pull(tables, out, make_march_scope(1))
    updated_row = {"drawdown_id": 1, "row_version": 2, "draw_date": SECOND}
    tables["raw_drawdown"] = make_raw_drawdowns(spark, {}, updated_row)
    store = pulls.run_drawdown_pull(tables, out, make_march_scope(2))
    assert_rows(
        store.all_drawdowns().select("draw_date", "outcome"), [(SECOND, "STORED")]
    )


def test_late_arriving_application_resolves_orphan_drawdown_from_another_day(
    spark, out
):
    tables = {"credit_application": applications(spark)}
    tables["raw_drawdown"] = make_raw_drawdowns(spark, {})
    tables["raw_application"] = make_raw_applications(spark)
    store = pulls.run_drawdown_pull(tables, out, make_march_scope(1))
    assert_rows(store.all_drawdowns().select("outcome"), [("UNKNOWN_APPLICATION",)])
    tables["raw_application"] = make_raw_applications(spark, {"biz_date": SECOND})
    store = pulls.run_drawdown_pull(tables, out, make_march_scope(2))
    assert_rows(
        store.all_drawdowns().select("draw_date", "outcome"), [(FIRST, "STORED")]
    )


def count_raw_scans(scans):
    return [sum(f"{name}.parquet" in scan for scan in scans) for name in RAW_TABLES]


def drawn(run):
    conversion_df = DailyTable.open(run.spark, f"{run.report_folder}/conversion").read()
    return conversion_df.select("biz_date", "product", "drawn_amount")


def run_night(spark, out, run_id, scope, application_rows, drawdown_rows):
    raw_dfs = (
        make_raw_applications(spark, *application_rows),
        make_raw_drawdowns(spark, *drawdown_rows),
    )
    run = NightlyRun(spark, dict(zip(RAW_TABLES, raw_dfs)), out, run_id, scope)
    run.execute()
    return run


def test_nightly_stages_share_raw_table_scans(spark, out):
    tables = ParquetTables(spark, sample_folder("sf0.001"))
    for day in (1, 2):
        with recorded_scans(spark) as scans:
            NightlyRun(
                spark, tables, out, f"night-{day}", make_march_scope(day)
            ).execute()
        assert count_raw_scans(scans) == [2, 2]
    for ingest_fn, expected in (
        (pulls.run_credit_pull, [2, 0]),
        (pulls.run_drawdown_pull, [2, 2]),
    ):
        with recorded_scans(spark) as scans:
            ingest_fn(tables, f"{out}/records", make_march_scope(3))
        assert count_raw_scans(scans) == expected


def test_corrected_extract_refreshes_affected_application_dates(spark, out):
    application_rows = [{}, {"biz_date": SECOND}]
    later_draw = {"draw_date": THIRD}
    run_night(
        spark,
        out,
        "all",
        Scope(),
        application_rows,
        [later_draw, {"application_id": 2, **later_draw}],
    )
    # The first drawdown is corrected under its original load ID, and the second is removed.
    run = run_night(
        spark,
        out,
        "again",
        make_march_scope(3),
        application_rows,
        [{"amount": "7", **later_draw}],
    )
    assert_rows(drawn(run), [(FIRST, "A", "7.00"), (SECOND, "A", "0.00")])


def test_republishing_earlier_date_retains_payouts_not_yet_stored(spark, out):
    application_rows = [{}, {"product": "b"}]
    future_drawdowns = [{"application_id": n, "draw_date": "20240309"} for n in (1, 2)]
    run_night(
        spark, out, "first", make_march_scope(1), application_rows, future_drawdowns
    )
    drawdown_rows = [*future_drawdowns, {"draw_date": SECOND, "amount": "5"}]
    with settings(spark, NO_BROADCAST):
        run_night(
            spark,
            out,
            "second",
            make_march_scope(2, ["A"]),
            application_rows,
            drawdown_rows,
        )
    drawdown_rows += [{"application_id": 2, "draw_date": THIRD, "amount": "1"}]
    run = run_night(
        spark, out, "third", make_march_scope(3), application_rows, drawdown_rows
    )
    assert_rows(drawn(run), [(FIRST, "A", "15.00"), (FIRST, "B", "11.00")])


def test_nightly_run_counts_payouts_loaded_by_standalone_ingestion(spark, out):
    initial_tables = dict(
        zip(
            RAW_TABLES,
            (make_raw_applications(spark, {}), make_raw_drawdowns(spark, {})),
        )
    )
    pulls.run_credit_pull(initial_tables, f"{out}/records")
    pulls.run_drawdown_pull(
        initial_tables | {"credit_application": applications(spark)}, f"{out}/records"
    )
    run = run_night(
        spark, out, "night", make_march_scope(2), [{}], [{}, {"draw_date": SECOND}]
    )
    assert_rows(drawn(run), [(FIRST, "A", "20.00")])


def test_duplicate_stored_id_blocks_publishing(spark, out):
    tables = {
        "raw_application": make_raw_applications(spark, {}),
        "raw_drawdown": make_raw_drawdowns(spark),
    }
    run = NightlyRun(spark, tables, out, "night-1", make_march_scope(1))
    run.execute(stop_after="store_drawdowns")
    application_table = run.store.applications
    application_table.replace(
        application_table.read().withColumn("biz_date", F.lit(date(2024, 3, 9))),
        make_march_scope(9),
    )
    with pytest.raises(MissingRecordsError, match="copies=2"):
        run.execute()
