"""End-to-end query tests on small inputs with manually calculated expected results."""

import math
from itertools import product

import pyarrow.parquet as parquet
import pytest

from creditloom.catalog import discover_queries
from creditloom.sources.tables import SCHEMAS
from tests.records import FIRST, SECOND
from tests.support import make_arrow_table, assert_rows, rows_of

THIRD, FOURTH = "2024-03-03", "2024-03-04"

_ENTRY_DEFAULTS = dict(
    customer_id=1, product="A", biz_date=FIRST, amount=100, posted_at=FIRST
)
_LEGACY_DEFAULTS = dict(
    cust_no=1, prod_cd="A ", appl_dt=FIRST, stat_cd="20", amt_cents=10000
)

# Default column values, which tests can override. The first column defaults to a 1-based row number.
ROW_DEFAULTS = {
    "credit_application": {**_ENTRY_DEFAULTS, "status": "APPROVED"},
    "drawdown": {
        **_ENTRY_DEFAULTS,
        "application_id": 1,
        "draw_date": FIRST,
        "status": "SUCCESS",
    },
    "ledger_left": {**_ENTRY_DEFAULTS, "status": "APPROVED"},
    "ledger_right": {**_ENTRY_DEFAULTS, "status_code": "20"},
    "legacy_application": _LEGACY_DEFAULTS,
    "raw_application": dict(application_id=1, source_db="mysql", extracted_at=FIRST),
    "process_event": dict(case_id=1),
}
REFERENCE_ROWS = {
    "status_map": [{"status_code": "20", "status": "APPROVED"}],
    "tier_band": [
        dict(risk_tier="T1", lo=500, hi=1000, min_rate="0.10", max_rate="0.20")
    ],
    "customer_profile": [{"risk_score": 500, "segment": "GIG"}, {"risk_score": 1000}],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query by name on tables specified as lists of per-row overrides."""

    def run_query(name, **tables):
        for table, rows in (REFERENCE_ROWS | tables).items():
            first_column, defaults = SCHEMAS[table].split()[0], ROW_DEFAULTS.get(
                table, {}
            )
            records = [
                {**defaults, first_column: n, **row}
                for n, row in enumerate(rows, start=1)
            ]
            parquet.write_table(
                make_arrow_table(SCHEMAS[table], records), tmp_path / f"{table}.parquet"
            )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def test_unmatched_entries_are_paired_in_posting_order(run):
    left = [
        {},
        {"posted_at": SECOND},
        {"application_id": None},
        {"amount": 7},
        {"amount": None},
    ]
    right = [{}, {"application_id": 8}, {"application_id": 9, "amount": 7}]
    right += [{"application_id": 10, "amount": None}]
    pairs_df = run("match_leftover_entries", ledger_left=left, ledger_right=right)
    assert_rows(
        pairs_df.select("left_id", "right_id", "ambiguous"),
        [(None, 8, True), (4, 9, False)],
    )


def test_open_item_clears_when_posted_or_is_overdue_after_three_days(run):
    left = [{}, {}, {}]
    right = [{}, {"posted_at": THIRD}, {"application_id": 4, "posted_at": FOURTH}]
    daily_df = run("open_items_daily", ledger_left=left, ledger_right=right)
    assert_rows(
        daily_df.filter("waiting_for = 'RIGHT'").drop("waiting_for"),
        [
            (FIRST, 2, 0, 2, 0),
            (SECOND, 0, 0, 2, 0),
            (THIRD, 0, 1, 1, 0),
            (FOURTH, 0, 0, 1, 1),
        ],
    )
    assert_rows(
        daily_df.filter("waiting_for = 'LEFT' AND opened > 0"),
        [(FOURTH, "LEFT", 1, 0, 1, 0)],
    )


def test_case_stays_in_stage_backlog_until_it_advances_or_closes(run):
    log = [(1, "APPLY", FIRST), (1, "REVIEW", SECOND), (1, "CLOSE", THIRD)]
    log += [(2, "APPLY", FIRST), (2, "SIGN", SECOND)]
    events = [dict(zip(("case_id", "stage", "ts"), event)) for event in log]
    backlog_df = run("process_backlog_daily", process_event=events)
    nonzero_counts = {
        (FIRST, "APPLY"): (2, 2),
        (SECOND, "APPLY"): (0, 1),
        (THIRD, "APPLY"): (0, 1),
    }
    nonzero_counts[SECOND, "REVIEW"] = (1, 1)
    keys = product((FIRST, SECOND, THIRD), ("APPLY", "REVIEW", "SIGN"))
    assert_rows(backlog_df, [(*key, *nonzero_counts.get(key, (0, 0))) for key in keys])


def test_transitions_count_loops_and_final_stages_but_not_duplicates(run):
    log = [
        (1, "APPLY", "00"),
        (2, "ERROR", "10.9"),
        (2, "ERROR", "10.9"),
        (3, "APPLY", "20"),
    ]
    log += [(4, "ERROR", "50")]
    events = [
        dict(event_id=n, stage=stage, ts=f"{FIRST} 09:00:{secs}")
        for n, stage, secs in log
    ]
    assert_rows(
        run("stage_transitions", process_event=events),
        [
            ("APPLY", "ERROR", 2, 1, 1.0, 20.0),
            ("ERROR", "APPLY", 1, 1, 0.5, 9.0),
            ("ERROR", None, 1, 1, 0.5, None),
        ],
    )


def test_extract_audit_assigns_each_row_to_one_category(run):
    raw_rows = [{"row_version": 2}, {"row_version": 2, "load_id": 1}]
    raw_rows += [
        {"row_version": version, "extracted_at": SECOND} for version in (4, 3, 3, 4)
    ]
    assert_rows(
        run("extract_audit", raw_application=raw_rows).drop("source_db"),
        [(FIRST, 2, 1, 1, 0, 0, 0), (SECOND, 4, 0, 0, 1, 1, 2)],
    )


def test_drawdown_integrity_reports_multiple_findings_per_drawdown(run):
    applications = [
        {},
        {"status": None, "biz_date": SECOND, "customer_id": 2, "product": "B"},
    ]
    drawdowns = [
        {"customer_id": None},
        {"application_id": 2},
        {"application_id": 9, "product": "B"},
    ]
    findings_df = run(
        "drawdown_integrity", credit_application=applications, drawdown=drawdowns
    )
    mismatches = (
        "NOT_APPROVED",
        "BEFORE_APPLICATION",
        "OTHER_CUSTOMER",
        "OTHER_PRODUCT",
    )
    expected = [*((2, finding) for finding in mismatches), (3, "NO_APPLICATION")]
    assert_rows(findings_df.select("drawdown_id", "finding"), expected)


def test_conversion_vintage_counts_only_approvals_that_reached_the_horizon(run):
    applications = [
        {},
        {"biz_date": THIRD},
        {"biz_date": "2024-03-08", "status": "REJECTED"},
    ]
    drawdowns = [
        {"draw_date": "2024-03-08"},
        {"application_id": 2, "draw_date": FOURTH},
    ]
    vintage_df = run(
        "conversion_vintage", credit_application=applications, drawdown=drawdowns
    )
    points = [(0, 2, 0, 0.0), (1, 2, 1, 0.5), (7, 1, 1, 1.0)]
    points += [(days, 0, 0, None) for days in (14, 30, 60)]
    assert_rows(vintage_df, [("2024-02-26", "A", *point) for point in points])


def test_whitelist_conversion_excludes_applications_before_upload(run):
    members = [
        {"customer_id": n, "list_name": "pilot", "added_on": SECOND}
        for n in (1, 2, 3, 4)
    ]
    applications = [{"customer_id": n, "biz_date": SECOND} for n in (1, 2)]
    applications += [
        {"customer_id": 3, "biz_date": THIRD, "status": "REJECTED"},
        {"customer_id": 4},
    ]
    conversion_df = run(
        "whitelist_conversion",
        whitelist=[*members, {**members[0], "added_on": THIRD}],
        credit_application=applications,
        drawdown=[{"amount": 30}, {"amount": 12}, {"application_id": 4}],
    )
    assert_rows(conversion_df, [("pilot", SECOND, 4, 3, 2, 1, "42.00", 0.25)])


def test_drawdowns_are_compared_thirty_days_before_and_after_price_raise(run):
    applications = [
        {"annual_rate": "0.1"},
        {"annual_rate": "0.2", "biz_date": "2024-03-31"},
    ]
    days = ("2024-02-29", FIRST, "2024-03-30", "2024-03-31", "2024-04-29", "2024-04-30")
    drawdowns = [{"draw_date": day, "amount": 2**n} for n, day in enumerate(days)]
    drawdowns += [{"product": "B"}, {"status": "FAILED"}]
    assert_rows(
        run(
            "price_raise_before_after",
            credit_application=applications,
            drawdown=drawdowns,
        ),
        [(2, 1, "A", "2024-03-31", 2, "6.00", 2, "24.00")],
    )


def test_psi_measures_drift_from_first_month(run):
    applications = [{}, {"customer_id": 2, "biz_date": "2024-04-30"}]
    psi_rows = sorted(
        run("tier_mix_stability", credit_application=applications).collect()
    )
    assert [row.share for row in psi_rows] == [0.75, 0.25, 0.25, 0.75]
    assert [row.psi_term for row in psi_rows] == pytest.approx(
        [0, 0, *[math.log(3) / 2] * 2]
    )


def test_tier_price_bounds_are_inclusive(run):
    applications = [
        {"annual_rate": rate} for rate in (None, "0.099999", "0.1", "0.2", "0.200001")
    ]
    applications += [{"customer_id": 2, "annual_rate": "0.9"}, {"status": "REJECTED"}]
    compliance_df = run("tier_price_compliance", credit_application=applications)
    assert_rows(compliance_df, [(FIRST, "A", "T1", 5, 1, 1, 2, 1, "100.00")])


def test_approval_rate_alert_requires_sufficient_volume_and_recent_baseline(run):
    applications = [
        {},
        {"status": "REJECTED"},
        *[{"biz_date": SECOND}] * 16,
        {"biz_date": "2024-03-31"},
    ]
    applications += [{**row, "product": "B"} for row in applications[:11]]
    alerts_df = run("approval_rate_alerts", credit_application=applications).filter(
        f"biz_date > '{FIRST}'"
    )
    assert_rows(
        alerts_df.select("product", "baseline_rate", "alert"),
        [("A", 0.5, "HIGH"), ("B", 0.5, "NONE"), ("A", None, "NONE")],
    )


def test_spike_in_price_raises_triggers_alert(run):
    applications = [{"annual_rate": rate} for rate in ("0.01", "0.02", "0.02")]
    applications += [
        {"annual_rate": f"0.{10 + step}", "biz_date": SECOND} for step in range(16)
    ]
    baseline, spike = sorted(
        run("price_raise_alerts", credit_application=applications).collect()
    )
    assert (baseline.raised_share, baseline.alert) == (0.5, "NONE")
    assert (spike.raised_share, spike.z_score, spike.alert) == (1.0, 4.0, "HIGH")


def test_asset_summary_weights_non_null_rates_by_amount(run):
    drawdowns = [
        {"annual_rate": "0.125", "settled": True},
        {"annual_rate": "0.25", "amount": 300},
    ]
    drawdowns += [
        {"amount": -50, "settled": False},
        {"status": "FAILED"},
        {"customer_id": None},
    ]
    assert_rows(
        run("asset_summary", drawdown=drawdowns).drop("month_start", "product"),
        [
            ("T1", 3, "350.00", "250.00", 87.5 / 400),
            ("UNTIERED", 1, "100.00", "100.00", None),
        ],
    )


def test_attach_profile_includes_band_lower_bound_and_keeps_unmatched_customers(run):
    applications = [{"customer_id": n} for n in (1, 2, 3, None)]
    enriched_df = run("attach_profile", credit_application=applications)
    assert_rows(
        enriched_df.select("has_profile", "segment", "risk_tier"),
        [
            (True, "GIG", "T1"),
            (True, None, "UNTIERED"),
            *[(False, None, "UNTIERED")] * 2,
        ],
    )


def test_credit_summary_accounts_for_every_status(run):
    applications = [
        {},
        {"amount": -30, "customer_id": 2},
        {"amount": None, "customer_id": None},
    ]
    applications += [
        {"status": status} for status in ("REJECTED", "PENDING", "approved", None)
    ]
    summary_df = run("credit_summary", credit_application=applications)
    assert_rows(summary_df, [(FIRST, "A", 7, 2, 3, 1, 1, 2, "70.00")])


def test_drawdown_summary_accounts_for_every_status(run):
    drawdowns = [
        {"application_id": None},
        {"amount": -1},
        {"status": "FAILED", "customer_id": 2},
    ]
    drawdowns += [{"status": "PROCESSING"}, {"status": None, "customer_id": None}]
    summary_df = run("drawdown_summary", drawdown=drawdowns)
    assert_rows(summary_df, [(FIRST, "A", 5, 2, 2, 1, 1, 1, "99.00", 0.4)])


def test_product_filter_requires_exact_match(run):
    filtered_df = run(
        "filter_products",
        drawdown=[{"product": name} for name in ("A", "B", "b", "B ")],
    )
    assert_rows(filtered_df.select("drawdown_id"), [(2,)])


def test_rollover_requires_later_successful_drawdown_and_allows_null_amount(run):
    settled_fields = {"settled": True, "settled_on": THIRD, "requested_at": SECOND}
    loans = [{**settled_fields, "amount": amount} for amount in (1, 2, 4)]
    renewal_fields = {"draw_date": "2024-04-01", "requested_at": THIRD}
    loans += [
        {**renewal_fields, "renews_id": 1, "amount": None},
        {**renewal_fields, "renews_id": 2, "requested_at": FIRST},
        {**renewal_fields, "renews_id": 3, "status": "FAILED"},
    ]
    vintage_df = run("repayment_vintage", drawdown=loans).filter("horizon_days = 7")
    assert (FIRST, "A", 7, "7.00", "6.00", "1.00", 6 / 7) in rows_of(vintage_df)
    chains_df = run("renewal_chains", drawdown=loans).filter("renewals > 0")
    assert_rows(chains_df.select("drawdown_id", "root_id"), [(4, 1)])


def test_customer_master_includes_customers_from_all_sources(run):
    applications = [{"annual_rate": "0.2", "biz_date": SECOND}, {"annual_rate": "0.3"}]
    drawdowns = [
        {"product": "B", "settled": True},
        {"amount": 5},
        {"customer_id": 4, "status": None},
    ]
    customers_df = run(
        "customer_master",
        whitelist=[
            {"customer_id": 3, "list_name": name}
            for name in ("pilot", "Target", "pilot")
        ],
        credit_application=[*applications, {"biz_date": THIRD}, {"customer_id": None}],
        drawdown=drawdowns,
    )
    columns = (
        "customer_id",
        "has_profile",
        "lists",
        "latest_rate",
        "products",
        "unsettled_amount",
    )
    assert_rows(
        customers_df.select(*columns),
        [
            (1, True, (), "0.200000", ("A", "B"), "5.00"),
            (2, True, (), None, (), "0.00"),
            (3, False, ("Target", "pilot"), None, (), "0.00"),
            (4, False, (), None, (), "0.00"),
        ],
    )


def test_format_drift_counts_new_format_only_on_first_day_seen(run):
    amounts = {FIRST: ["10", "25"], SECOND: ["30", "1,2", " 　", "n/a"], THIRD: ["N/A"]}
    raw_rows = [
        {"extracted_at": day, "amount": text}
        for day in amounts
        for text in amounts[day]
    ]
    duplicate = {**raw_rows[0], "load_id": 1}
    drift_df = run(
        "detect_format_drift", raw_application=[*raw_rows, duplicate], raw_drawdown=[]
    )
    assert_rows(
        drift_df.filter("column_name = 'amount'").drop("source_table", "column_name"),
        [
            (FIRST, 2, 0, 2, 1, "99", 2),
            (SECOND, 4, 1, 3, 3, "9,9", 2),
            (THIRD, 1, 0, 1, 1, "A/A", 0),
        ],
    )
