"""Hand-computed cases for business rules that SQL parity tests alone cannot verify."""

from datetime import datetime, timedelta

import pytest

from creditloom.plans.controls import payouts
from creditloom.plans.controls.process_records import process_record_findings
from creditloom.plans.metrics import book, trends
from creditloom.plans.networks import links
from creditloom.plans.process import flow
from creditloom.plans.segments.velocity import compute_application_velocity
from creditloom.plans.upkeep.history import build_daily_status_snapshot
from tests.records import applications, drawdowns, make_raw_applications
from tests.support import assert_rows, table

START = datetime(2024, 3, 1, 23, 59)


def after(**elapsed):
    return START + timedelta(**elapsed)


def test_three_payouts_forty_seconds_apart_yield_two_duplicates(spark):
    rows = [{"requested_at": after(seconds=seconds)} for seconds in (0, 40, 80, 140.5)]
    duplicates_df = payouts.find_duplicate_payouts(drawdowns(spark, *rows))
    assert_rows(
        duplicates_df.select("drawdown_id", "previous_id", "gap_seconds"),
        [(2, 1, 40), (3, 2, 40)],
    )


def test_breach_requires_exceeding_limit_and_persists_after_reversal(spark):
    rows = [
        {"requested_at": START, "amount": amount} for amount in ("100", "0.01", "-50")
    ]
    breaches_df = payouts.find_limit_breaches(
        applications(spark, {}), drawdowns(spark, *rows)
    )
    assert_rows(breaches_df, [(1, "100.00", 2, str(START), "100.01", "50.01")])


def test_velocity_includes_window_start_and_excludes_equal_timestamps(spark):
    times = [START, START, after(hours=24), after(hours=24, microseconds=1)]
    applications_df = applications(spark, *[{"applied_at": time} for time in times])
    velocity_df = compute_application_velocity(applications_df).select(
        "application_id", "prior_1d", "prior_7d"
    )
    assert_rows(velocity_df, [(1, 0, 0), (2, 0, 0), (3, 2, 2), (4, 1, 3)])


def test_error_burst_spans_midnight_and_exact_five_minute_gaps(spark):
    errors = [(0, "a"), (300, "A"), (300, "A"), (600, None), (901, "b")]
    events = [
        {"event_id": s, "ts": after(seconds=s), "detail": detail}
        for s, detail in errors
    ]
    bursts_df = flow.error_bursts(
        table(spark, "process_event", events, case_id=1, stage="ERROR")
    )
    assert_rows(bursts_df, [(1, str(START), str(after(seconds=600)), 3, 2)])


def test_channel_shift_is_attributed_entirely_to_mix_effect(spark):
    """The overall approval rate falls from 75% to 25% while per-channel rates stay constant."""
    approved = {"channel": "branch"}
    rejected = {"channel": None, "status": "REJECTED"}
    april_rows = [
        {**row, "biz_date": "2024-04-01"}
        for row in (approved, rejected, rejected, rejected)
    ]
    bridge_df = trends.approval_rate_bridge(
        applications(spark, approved, approved, approved, rejected, *april_rows)
    )
    effects = bridge_df.groupBy().sum("mix_effect", "rate_effect").first()
    assert tuple(effects) == pytest.approx((-0.5, 0))


@pytest.fixture
def one_loan_repaid_and_one_renewed(spark):
    january_loan = {
        "draw_date": "2024-01-01",
        "requested_at": "2024-01-01",
        "settled": True,
    }
    return drawdowns(
        spark,
        {**january_loan, "settled_on": "2024-01-20"},
        {**january_loan, "settled_on": "2024-03-01", "amount": 30},
        {"requested_at": "2024-03-01", "renews_id": 2, "amount": 30},
    )


def test_renewed_loan_is_not_counted_as_repaid(one_loan_repaid_and_one_renewed):
    vintage_df = book.repayment_vintage(
        one_loan_repaid_and_one_renewed, horizons=[7, 60, 90]
    )
    assert_rows(
        vintage_df.filter("month_start = '2024-01-01'").drop("month_start", "product"),
        [
            (7, "40.00", "0.00", "0.00", 0.0),
            (60, "40.00", "10.00", "30.00", 0.25),
            (90, "0.00", "0.00", "0.00", None),
        ],
    )


def test_renewed_loan_ages_from_original_drawdown(one_loan_repaid_and_one_renewed):
    aging_df = links.loan_book_aging(one_loan_repaid_and_one_renewed)
    assert_rows(aging_df, [("A", 0, 60, 1, 1, "30.00")])


def test_customers_link_transitively_and_tokens_match_only_within_type(spark):
    tokens = [("p", None), ("p", "d"), ("", "d"), ("", "p")]
    profiles = [
        dict(customer_id=n, phone_token=p, device_token=d)
        for n, (p, d) in enumerate(tokens)
    ]
    groups_df = links.linked_customer_groups(
        table(spark, "customer_profile", profiles), drawdowns(spark, {"customer_id": 2})
    )
    assert_rows(groups_df, [(n, 0, 3, "10.00") for n in range(3)] + [(3, 3, 1, "0.00")])


def test_daily_snapshot_reports_point_in_time_status(spark):
    extracts = [(2, "pending", 1), (3, "approved", 2), (1, "pending", 3)]
    versions = [
        dict(
            application_id=1,
            row_version=version,
            status=status,
            extracted_at=f"2024-03-0{day}",
        )
        for version, status, day in extracts
    ]
    snapshot_df = build_daily_status_snapshot(make_raw_applications(spark, *versions))
    assert_rows(
        snapshot_df.filter("applications > 0").select("report_date", "status"),
        [
            ("2024-03-01", "PENDING"),
            ("2024-03-02", "APPROVED"),
            ("2024-03-03", "APPROVED"),
        ],
    )


def test_event_log_and_records_are_reconciled_in_both_directions(spark):
    log = [(2, "SIGN"), (2, "DISBURSE"), (9, "APPLY"), (None, "DISBURSE")]
    events_df = table(
        spark, "process_event", [dict(case_id=case, stage=stage) for case, stage in log]
    )
    applications_df = applications(spark, {}, {"status": None})
    assert_rows(
        process_record_findings(events_df, applications_df, drawdowns(spark, {})),
        [
            (1, "NOT_LOGGED"),
            (1, "PAID_WITHOUT_DISBURSE"),
            (2, "SIGNED_WITHOUT_APPROVAL"),
            (2, "DISBURSED_WITHOUT_PAYOUT"),
            (9, "UNKNOWN_APPLICATION"),
        ],
    )
