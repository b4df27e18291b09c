"""Tests that the bridge classifies every discrepancy cause and reconciles to the control totals."""

import random

import pytest

from creditloom.cli import main
from creditloom.plans.reconcile import bridge
from creditloom.plans.reconcile.queries import control_total_bridge
from creditloom.plans.reconcile.report import LEDGER_TABLES
from creditloom.plans.reconcile.sql import TOTAL_BRIDGE
from creditloom.sources.versioned_table import VersionedTable
from tests.records import FIRST, SECOND
from tests.support import NO_BROADCAST, assert_matches_sql, assert_rows, settings, table

FIELDS = ("application_id", "amount", "biz_date", "posted_at", "product", "customer_id")


def ledgers(spark, left_rows, right_rows):
    defaults = dict(biz_date=FIRST, posted_at=FIRST, product="A", customer_id=1)
    return {
        name: table(spark, name, [dict(zip(FIELDS, row)) for row in rows], **defaults)
        for name, rows in zip(LEDGER_TABLES, (left_rows, right_rows))
    }


def stored(tables, data_dir):
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_bridge_classifies_every_discrepancy_cause(spark):
    cases = [
        ([(1, 10)], [(1, 10)]),
        ([(2, 20)] * 3, [(2, 20)]),
        ([(3, 30)], [(3, 35), (3, 30, FIRST, SECOND)]),
        ([(4, 40)], [(4, "40.01", SECOND)]),
        ([(5, 50)], [(5, 50, FIRST, FIRST, "B")]),
        ([(6, 6), (7, 7), (8, None), (9, 9)], [(6, 600), (7, -7), (8, 8), (9, 12)]),
        ([(None, 70), (10, 70)], [(11, 70)]),
        ([(None, None)], [(None, None), (12, 80)]),
    ]
    tables = ledgers(spark, *[sum(side, []) for side in zip(*cases)])
    assert_rows(
        bridge.total_bridge(*tables.values()),
        [
            (FIRST, "A", "REPEATED", 2, -2, "-40.00"),
            (FIRST, "A", "SUPERSEDED", 1, 1, "35.00"),
            (FIRST, "A", "OTHER_DAY", 1, -1, "-40.00"),
            (SECOND, "A", "OTHER_DAY", 1, 1, "40.00"),
            (SECOND, "A", "ROUNDING", 1, 0, "0.01"),
            (FIRST, "A", "OTHER_PRODUCT", 1, -1, "-50.00"),
            (FIRST, "B", "OTHER_PRODUCT", 1, 1, "50.00"),
            (FIRST, "A", "UNIT_ERROR", 1, 0, "594.00"),
            (FIRST, "A", "SIGN_ERROR", 1, 0, "-14.00"),
            (FIRST, "A", "MISSING_AMOUNT", 1, 0, "8.00"),
            (FIRST, "A", "UNEXPLAINED", 1, 0, "3.00"),
            (FIRST, "A", "LOST_ID", 1, 0, "0.00"),
            (FIRST, "A", "LEFT_ONLY", 2, -2, "-70.00"),
            (FIRST, "A", "RIGHT_ONLY", 2, 2, "80.00"),
        ],
    )


def test_bridge_matches_sql_on_random_ledgers_with_skew_ties_and_nulls(spark, tmp_path):
    rng = random.Random(0)
    amounts = [None, 0, 1, -1, "1.01", 100, "9999999999999999.99"]
    choices = [
        amounts,
        [None, FIRST, SECOND],
        [FIRST, SECOND],
        [None, "A", "B"],
        [None, 1, 2],
    ]

    def generate_posting():
        return rng.choice([None, 7, rng.randrange(900)]), *map(rng.choice, choices)

    data_dir = stored(
        ledgers(spark, *[[generate_posting() for _ in range(3000)] for _ in "LR"]),
        tmp_path,
    )
    with settings(spark, NO_BROADCAST):
        assert_matches_sql(
            control_total_bridge(spark, data_dir), TOTAL_BRIDGE, data_dir, LEDGER_TABLES
        )


def test_entry_stays_unmatched_when_counterpart_misses_cutoff(spark, tmp_path, out):
    data_dir = stored(ledgers(spark, [(1, 10)], [(1, 10, FIRST, SECOND)]), tmp_path)
    main(["bridge-totals", "--data", data_dir, "--out", out, "--cut-off", SECOND])
    published_df = VersionedTable(
        spark, f"{out}/open_20240302T000000000000/bridge"
    ).read()
    assert_rows(published_df, [(FIRST, "A", "LEFT_ONLY", 1, -1, "-10.00")])


def test_bridge_is_not_published_on_control_total_mismatch(
    spark, tmp_path, monkeypatch
):
    mismatched_bridge_df = bridge.total_bridge(*ledgers(spark, [(1, 10)], []).values())
    monkeypatch.setattr(bridge, "total_bridge", lambda *_: mismatched_bridge_df)
    with pytest.raises(bridge.UnexplainedDifferenceError, match="-0.01"):
        bridge.run_total_bridge(ledgers(spark, [(1, "10.01")], []), str(tmp_path))
    assert list(tmp_path.iterdir()) == []
