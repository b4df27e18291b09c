"""Test that physical plans keep the scan, join and shuffle optimizations needed at scale."""

import re
from datetime import date

import pytest

from creditloom.catalog import discover_queries
from creditloom.plans.ingest.feeds import APPLICATIONS, DRAWDOWNS, RecordVersions
from creditloom.plans.metrics.conversion import link_drawdowns
from creditloom.scope import Scope
from creditloom.sources.tables import ParquetTables
from creditloom.streaming.process import StageCounts
from tests.support import NO_BROADCAST, physical_plan, sample_folder, settings


def get_query_plan(spark, name):
    with settings(spark, NO_BROADCAST):
        return physical_plan(discover_queries()[name](spark, sample_folder("sf0.001")))


def test_daily_extract_uses_predicate_pushdown_and_column_pruning(spark):
    scan = get_query_plan(spark, "extract_daily").split("PushedFilters:")[1]
    assert "EqualTo(product,A)" in scan
    assert "GreaterThanOrEqual(applied_at" in scan and "LessThan(applied_at" in scan
    assert "remark" not in scan


@pytest.mark.parametrize("name", ["stage_times", "stuck_cases", "stage_transitions"])
def test_unused_error_detail_column_is_pruned(spark, name):
    assert "detail" not in get_query_plan(spark, name)


@pytest.mark.parametrize("name", ["stage_times", "stage_transitions", "error_bursts"])
def test_hot_keys_reuse_materialized_events_without_rescanning_log(spark, name):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        scans = re.findall(r"^Location: .*", get_query_plan(spark, name), re.MULTILINE)
    assert sum("process_event" in scan for scan in scans) == 1
    assert sum("hot-rows" in scan for scan in scans) > 1


@pytest.mark.parametrize("feed", [APPLICATIONS, DRAWDOWNS], ids=lambda feed: feed.table)
def test_single_day_load_filters_by_id_before_its_only_shuffle(spark, feed):
    tables = ParquetTables(spark, sample_folder("sf0.001"))
    latest_df = RecordVersions(feed, tables, Scope([date(2024, 3, 1)])).newest()
    plan_nodes = re.findall(
        r"^\(\d+\) (\w*Join|Exchange)", physical_plan(latest_df), re.MULTILINE
    )
    assert plan_nodes == ["BroadcastHashJoin", "Exchange"]


def test_micro_batch_filters_event_history_with_broadcast_joins_before_shuffle(
    spark, out
):
    stage_counts = StageCounts(spark, out)
    events_df = stage_counts.prepare(
        ParquetTables(spark, sample_folder("sf0.001"))["process_event"]
    )
    stage_counts.changes(events_df.filter("event_id % 2 = 0"), 0)
    changes_df = stage_counts.changes(events_df.filter("event_id % 3 = 0"), 1)
    plan_nodes = re.findall(
        r"^\(\d+\) (\w*Join|Exchange)", physical_plan(changes_df), re.MULTILINE
    )
    assert plan_nodes == ["BroadcastHashJoin", "BroadcastHashJoin", "Exchange"]


def test_tables_bucketed_by_application_id_join_without_shuffle(spark, tmp_path):
    tables = ParquetTables(spark, sample_folder("sf0.001"))
    names = ("credit_application", "drawdown")
    for name in names:
        writer = tables[name].write.bucketBy(4, "application_id")
        writer.saveAsTable(name, path=str(tmp_path / name))
    with settings(spark, NO_BROADCAST):
        assert "Exchange" not in physical_plan(link_drawdowns(*map(spark.table, names)))
