"""Tests for daily balance movements and reconciliation against stored data."""

import shutil
from pathlib import Path

import pytest

from creditloom.cli import main
from creditloom.plans.ingest.balances import (
    DayBalances,
    BalanceMismatchError,
    derive_movements,
    roll_forward,
)
from creditloom.scope import Span
from tests.records import (
    FIRST,
    SECOND,
    applications,
    make_raw_applications,
    make_raw_drawdowns,
)
from tests.support import assert_rows, make_df

CHANGE_SCHEMA = """
    feed string, state string, record_date date, amount decimal(18,2), previous_state string,
    previous_record_date date, previous_amount decimal(18,2)"""


def changes(spark, *rows):
    return make_df(spark, CHANGE_SCHEMA, [("DRAWDOWN", *row) for row in rows])


def test_derives_every_movement_type(spark):
    expected = {
        ("STORED", FIRST, 1): [(FIRST, "new", "1.00")],
        ("STORED", FIRST, 2, "WAITING", FIRST, 2): [(FIRST, "released", "2.00")],
        ("STORED", FIRST, 3, "QUARANTINED", None, None): [(FIRST, "mended", "3.00")],
        ("STORED", FIRST, 4, "STORED", FIRST, "4.50"): [(FIRST, "corrected", "-0.50")],
        ("STORED", SECOND, 6, "STORED", FIRST, 5): [
            (FIRST, "moved_out", "-5.00"),
            (SECOND, "moved_in", "6.00"),
        ],
        ("DELETED", SECOND, 1, "STORED", FIRST, 7): [(FIRST, "voided", "-7.00")],
        ("QUARANTINED", None, None, "STORED", FIRST, 8): [
            (FIRST, "set_aside", "-8.00")
        ],
        ("DELETED", FIRST, 9, "WAITING", FIRST, 9): [],
        ("QUARANTINED", FIRST, None): [],
    }
    assert_rows(
        derive_movements(changes(spark, *expected)).drop("feed"),
        sum(expected.values(), []),
    )


def test_roll_forward_keeps_unchanged_day_and_closes_emptied_day_at_zero(spark):
    initial_df = roll_forward(
        changes(spark, ("STORED", FIRST, 5), *[("STORED", SECOND, 7)] * 2)
    )
    updated_df = roll_forward(
        changes(spark, ("DELETED", FIRST, 5, "STORED", FIRST, 5)), initial_df
    )
    columns = (
        "opening_rows",
        "voided_rows",
        "closing_rows",
        "closing_amount",
        "has_moved",
    )
    assert_rows(
        updated_df.select("record_date", *columns),
        [(FIRST, 1, 1, 0, "0.00", True), (SECOND, 2, 0, 2, "14.00", False)],
    )


def test_duplicate_file_causes_mismatch_only_in_its_partition(spark, out):
    balances = DayBalances(spark, out)
    with pytest.raises(FileNotFoundError):
        balances.prove()
    tables = {
        "credit_application": applications(spark),
        "raw_drawdown": make_raw_drawdowns(spark),
    }
    tables["raw_application"] = make_raw_applications(spark, {}, {"biz_date": SECOND})
    balances.apply(tables, Span())

    # Simulate corruption by duplicating a data file.
    (file,) = Path(out).glob(f"applications/stored/biz_date={FIRST}/*.parquet")
    shutil.copy(file, file.with_name("restored.parquet"))
    assert_rows(balances.discrepancies(), [("CREDIT", FIRST, 1, "100.00", 2, "200.00")])
    main(["prove-balances", "--out", out, "--days", SECOND, SECOND])
    with pytest.raises(BalanceMismatchError, match="held_rows=2"):
        main(["prove-balances", "--out", out])
