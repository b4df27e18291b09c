"""Tests for reconciliation and process workbook contents and single-day reruns."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from creditloom.plans.process.monitor import stage_times_in_scope, run_process_workbooks
from creditloom.plans.reconcile.report import (
    items_first_posted,
    run_reconciliation_workbooks,
)
from creditloom.scope import Scope
from creditloom.sources.tables import ParquetTables
from tests.records import FIRST, SECOND
from tests.support import assert_rows, physical_plan, sample_folder, table

RERUN = [date(2024, 3, 2)]
AS_OF = datetime(2024, 3, 9)


def get_workbook_mtimes(folder):
    """Return each workbook's modification time, keyed by report date."""
    return {
        file.name[7:17]: file.stat().st_mtime_ns
        for file in Path(folder).glob("files/*.xlsx")
    }


def ledgers(spark, left_rows, right_rows):
    defaults = {"amount": 10, "posted_at": FIRST}
    return {
        "ledger_left": table(
            spark, "ledger_left", left_rows, status="APPROVED", **defaults
        ),
        "ledger_right": table(
            spark, "ledger_right", right_rows, status_code="1", **defaults
        ),
        "status_map": table(
            spark, "status_map", [{"status_code": "1", "status": "APPROVED"}]
        ),
    }


def test_reconciliation_workbook_contents_and_single_day_rerun(spark, out):
    second_day = {"posted_at": SECOND}
    left_rows = [
        {"application_id": 1},
        {"application_id": 2},
        {"application_id": 3},
        {},
    ]
    left_rows += [{"application_id": 4, **second_day}]
    right_rows = [
        {"application_id": 1, **second_day},
        {"application_id": 2, "amount": "10.01"},
    ]
    report_df = run_reconciliation_workbooks(ledgers(spark, left_rows, right_rows), out)
    assert_rows(
        report_df,
        [
            (FIRST, "summary", 2, "AMOUNT_MISMATCH", None, 1, 0.25, "10.00", "10.01"),
            (FIRST, "summary", 3, "LEFT_ONLY", None, 1, 0.25, "10.00", "0.00"),
            (FIRST, "summary", 4, "MATCH", None, 1, 0.25, "10.00", "10.00"),
            (FIRST, "summary", 5, "NULL_KEY", None, 1, 0.25, "10.00", "0.00"),
            (FIRST, "breaks", 2, "AMOUNT_MISMATCH", 2, 1, 0.25, "10.00", "10.01"),
            (FIRST, "breaks", 3, "LEFT_ONLY", 3, 1, 0.25, "10.00", "0.00"),
            (SECOND, "summary", 2, "LEFT_ONLY", None, 1, 1.0, "10.00", "0.00"),
            (SECOND, "breaks", 2, "LEFT_ONLY", 4, 1, 1.0, "10.00", "0.00"),
        ],
    )

    # ID 1 is also posted on the rerun date but belongs to the previous day. ID 4's match arrives a year late.
    mtimes_before = get_workbook_mtimes(out)
    right_rows += [{"application_id": 4, "posted_at": "2025-03-02"}, second_day]
    assert_rows(
        run_reconciliation_workbooks(ledgers(spark, left_rows, right_rows), out, RERUN),
        [
            (SECOND, "summary", 2, "MATCH", None, 1, 0.5, "10.00", "10.00"),
            (SECOND, "summary", 3, "NULL_KEY", None, 1, 0.5, "0.00", "10.00"),
        ],
    )
    assert get_workbook_mtimes(out).items() & mtimes_before.items() == {
        (FIRST, mtimes_before[FIRST])
    }


def test_process_workbook_contents_and_single_day_rerun(spark, out):
    def run(events, days=None):
        rows = [dict(zip(("case_id", "stage", "ts"), event)) for event in events]
        tables = {"process_event": table(spark, "process_event", rows)}
        return run_process_workbooks(tables, out, AS_OF, days=days)

    events = [(case_id, "APPLY", FIRST) for case_id in (1, 2, 3, 4)] + [
        (5, "APPLY", SECOND)
    ]
    events += [(1, "REVIEW", f"{FIRST} 00:00:10"), (2, "REVIEW", f"{FIRST} 00:00:15")]
    events += [
        (1, "SIGN", f"{FIRST} 00:01:10"),
        (3, "CLOSE", SECOND),
        (4, "APPLY", SECOND),
    ]
    assert_rows(
        run(events).filter(f"entry_date = '{FIRST}'").drop("entry_date"),
        [
            ("funnel", 2, "APPLY", 4, 1.0, None),
            ("funnel", 3, "REVIEW", 2, 0.5, None),
            ("funnel", 4, "SIGN", 1, 0.25, None),
            ("funnel", 5, "DISBURSE", 0, 0.0, None),
            ("times", 2, "REVIEW", 2, None, 12.5),
            ("times", 3, "SIGN", 1, None, 60.0),
            ("times", 4, "DISBURSE", 0, None, None),
            ("stuck", 2, "APPLY", 1, None, None),
            ("stuck", 3, "REVIEW", 1, None, None),
            ("stuck", 4, "SIGN", 1, None, None),
        ],
    )

    # Case 4 has a second APPLY event on the rerun date, which does not count as a new case.
    mtimes_before = get_workbook_mtimes(out)
    report_df = run([*events, (5, "REVIEW", "2024-03-08")], RERUN)
    assert_rows(
        report_df.filter("cases > 0").select("sheet", "stage", "cases"),
        [("funnel", "APPLY", 1), ("funnel", "REVIEW", 1), ("times", "REVIEW", 1)],
    )
    assert get_workbook_mtimes(out).items() & mtimes_before.items() == {
        (FIRST, mtimes_before[FIRST])
    }


@pytest.mark.parametrize(
    "one_day",
    [
        items_first_posted,
        lambda tables, scope: stage_times_in_scope(tables["process_event"], scope),
    ],
    ids=["ledgers", "process log"],
)
def test_single_day_plan_filters_ids_before_its_only_shuffle(spark, one_day):
    df = one_day(ParquetTables(spark, sample_folder("sf0.001")), Scope(RERUN))
    plan_nodes = re.findall(
        r"^\(\d+\) (\w*Join|Exchange)", physical_plan(df), re.MULTILINE
    )
    assert plan_nodes[0] == "BroadcastHashJoin" and plan_nodes.count("Exchange") == 1
