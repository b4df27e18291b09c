"""Test that range checksums find the same rows as a full diff and shuffle only those rows."""

import random
import re
from datetime import datetime

import pytest

from creditloom.cli import main
from creditloom.operators.checksums import RangeTree
from creditloom.operators.rows import diff_rows
from creditloom.plans.reconcile.ranges import run_checksum_reconciliation
from creditloom.plans.reconcile.sql import RANGE_CHECKSUMS, ROW_COUNT_DIFFERENCES
from creditloom.scope import Span
from creditloom.sources.tables import ParquetTables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    physical_plan,
    rows_of,
    sample_folder,
)

SCHEMA = "id bigint, first string, second string, amount decimal(18,2)"


def reconcile_by_checksum(tree, left_df, right_df):
    comparison_df = tree.compare(tree.checksums(left_df), tree.checksums(right_df))
    diff_df = tree.differing_rows(left_df, right_df, comparison_df)
    return tree.with_differences(comparison_df, diff_df), diff_df


def test_isolates_offsetting_errors_to_expected_ranges(spark):
    common_rows = [
        (-1, "a", "b", 1),
        (15, "a", "b", 1),
        (15, "a", "b", 1),
        (250, None, None, None),
    ]
    left = [*common_rows, (1, "a", "b", 5), (2, "a", "b", 7), (None, "a", "b", 1)]
    right = [
        (1, "a", "b", 7),
        (2, "a", "b", 5),
        (-200, "a", "b", 1),
        *reversed(common_rows),
    ]
    tree = RangeTree("id", (100, 10))
    ranges_df, _ = reconcile_by_checksum(
        tree, make_df(spark, SCHEMA, left), make_df(spark, SCHEMA, right)
    )
    assert_rows(
        ranges_df.drop("left_checksum", "right_checksum"),
        [
            (100, None, 1, 0, False, 1),
            (100, -200, 0, 1, False, 1),
            (100, -100, 1, 1, True, 0),
            (100, 0, 4, 4, False, 4),
            (100, 200, 1, 1, True, 0),
            (10, -200, 0, 1, False, 1),
            (10, 0, 2, 2, False, 4),
            (10, 10, 2, 2, True, 0),
        ],
    )


def test_differing_rows_match_full_diff(spark):
    rng = random.Random(0)
    left = [(rng.randrange(-9000, 9000), "a", "b", n) for n in range(4000)]
    right = [row for row in left if rng.random() > 0.005] + left[:1] * 2
    # These rows would collide under a hash that mishandles column boundaries or nulls.
    left += [(2**63 - 1, "ab", "", 1), (20_000, None, "x", 1), (30_000, None, "x", 1)]
    right += [(2**63 - 1, "a", "b", 1), (20_000, "x", None, 1), (30_000, "-", "x", 1)]
    left, right = make_df(spark, SCHEMA, left), make_df(
        spark, SCHEMA, right + [(-(2**63),)]
    )
    ranges_df, diff_df = reconcile_by_checksum(RangeTree("id"), left, right)
    assert rows_of(diff_df) == rows_of(diff_rows(left, right))
    candidate_count_df = (
        ranges_df.filter("range_width = 16 AND NOT agrees").groupBy().sum("left_rows")
    )
    assert candidate_count_df.first()[0] < 200
    plan_nodes = re.findall(
        r"^\(\d+\) (\w*Join|Exchange)", physical_plan(diff_df), re.MULTILINE
    )
    assert plan_nodes == ["BroadcastHashJoin", "BroadcastHashJoin", "Exchange"]


def test_incremental_checksum_update_matches_full_run(spark, out):
    folder = sample_folder("sf0.001")
    last_cut_off = datetime(2024, 4, 1)
    main(
        [
            "reconcile-checksums",
            "--data",
            folder,
            "--out",
            out,
            "--cut-off",
            str(last_cut_off),
        ]
    )
    tables = ParquetTables(spark, folder)
    outputs = run_checksum_reconciliation(tables, out, Span(start=last_cut_off))
    assert_matches_sql(outputs["ranges"], RANGE_CHECKSUMS, folder)
    assert_matches_sql(outputs["differing_rows"], ROW_COUNT_DIFFERENCES, folder)
    with pytest.raises(FileNotFoundError):
        run_checksum_reconciliation(tables, out, Span(start=datetime(2024, 4, 2)))


def test_supports_single_range_width(spark):
    left_df = make_df(spark, SCHEMA, [(1,), (None,), (25,)])
    right_df = make_df(spark, SCHEMA, [(None,), (1,)])
    ranges_df, _ = reconcile_by_checksum(RangeTree("id", [10]), left_df, right_df)
    assert_rows(
        ranges_df.select("range_start", "differing_rows"), [(None, 0), (0, 0), (20, 1)]
    )


@pytest.mark.parametrize("widths", [(), (10, 100), (100, 30), (16, 16), (0,)])
def test_ranges_must_nest(widths):
    with pytest.raises(ValueError, match="divide"):
        RangeTree("id", widths)
