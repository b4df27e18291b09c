"""Small edge-case input tables that still satisfy their key and not-null constraints.

All data is synthetic, including the deliberately corrupted text. Values are sampled from small
pools so that ties, duplicates and boundary values are common. Keys are skewed: one customer, credit
line, case and device each account for over a third of the rows in their tables.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as parquet

MONEY = pa.decimal128(18, 2)
RATE = pa.decimal128(9, 6)
TIME = pa.timestamp("us")


def _parse_decimals(text: str) -> list[Decimal]:
    return [Decimal(number) for number in text.split()]


DAYS = [
    date.fromisoformat(day)
    for day in """
        2023-10-31 2023-11-01 2023-12-31 2024-01-30 2024-02-01 2024-02-28 2024-02-29 2024-03-01
        2024-03-04 2024-03-09 2024-03-10 2024-03-11 2024-04-28 2024-04-30 2024-05-01""".split()
]
# 02:30 on 10 March falls in the US daylight saving gap. The other values are at or near thresholds.
SECONDS_OF_DAY = [
    0,
    0,
    60,
    120.000001,
    300,
    600,
    900.000001,
    9000,
    21600,
    64800,
    86399.999999,
]
TIMES = [
    datetime(day.year, day.month, day.day) + timedelta(seconds=seconds)
    for day in DAYS
    for seconds in SECONDS_OF_DAY
]

CUSTOMERS = [1] * 20 + [*range(-1, 30), 999, None, None]
APPLICATIONS = [1] * 50 + [*range(-1, 80), 9999, None, None, None]
APPLICATION_STATUSES = ["APPROVED"] * 6 + [
    "REJECTED",
    "REJECTED",
    "PENDING",
    "approved",
    "",
    None,
]
DRAWDOWN_STATUSES = ["SUCCESS"] * 8 + ["FAILED", "PROCESSING", "SUCCESS ", None]
AMOUNTS = [
    *_parse_decimals("100 100 100 100.01 95 105 10000 0 -100 1234567890123456.78"),
    None,
]
RATES = [*_parse_decimals("0.12 0.12 0.18 0.12345 0 -0.000049"), None]
PRODUCTS = ["A", "A", "A", "B", "B", "白 条/1", ""]
REMARKS = ["", " ", "授信ab", "a\r\nb", "🙂𠮷ｶ", "　x\t", "长" * 40_000, None, None]
STAGES = (
    ["APPLY", "REVIEW", "SIGN", "DISBURSE"] * 3
    + ["ERROR"] * 9
    + ["CLOSE", "apply", None]
)

RAW_PRODUCTS = ["A", " a", "B　", "\t", None]
RAW_NUMBERS = [
    *["100", " 100.005\t", "+7", "007.10"] * 5,
    *["-1.005", "0.004", "1.", ".5", "1e3", "1,200.00", "１２", "NaN", "5\n", "", None],
    *["9999999999999999.994", "9999999999999999.995", "999.9999995"],
]
RAW_DAYS = [
    *["20240229", "2024-03-10 ", "　2024/03/01"] * 8,
    *[
        "20230229",
        "2024-2-3",
        "2024-03/01",
        "0000-00-00",
        "00000101",
        "2024-03-01\n",
        "",
        None,
    ],
]

# Maps each table to (row count, {column: (value pool, type)}). A pool of None gives sequential IDs.
TABLE_SPECS = {
    "credit_application": (
        300,
        {
            "application_id": (None, pa.int64()),
            "customer_id": (CUSTOMERS, pa.int64()),
            "product": (PRODUCTS, pa.string()),
            "biz_date": (DAYS, pa.date32()),
            "status": (APPLICATION_STATUSES, pa.string()),
            "amount": (AMOUNTS, MONEY),
            "annual_rate": (RATES, RATE),
            "channel": (["app", "app", "web", "Ｗeb", "𠮷", None], pa.string()),
            "reject_reason": (
                ["UNKNOWN", "a", "B", "b", "评分", "ｶ", "𠮷", "", None],
                pa.string(),
            ),
            "remark": (REMARKS, pa.string()),
            "applied_at": (TIMES, TIME),
            "updated_at": (TIMES, TIME),
            "row_version": ([1, 2, 4, 6], pa.int32()),
        },
    ),
    "drawdown": (
        600,
        {
            "drawdown_id": (None, pa.int64()),
            "application_id": (APPLICATIONS, pa.int64()),
            "customer_id": (CUSTOMERS, pa.int64()),
            "product": ([*PRODUCTS, "C"], pa.string()),
            "draw_date": (DAYS[1:] + [date(2024, 5, 3)], pa.date32()),
            "status": (DRAWDOWN_STATUSES, pa.string()),
            "amount": (AMOUNTS, MONEY),
            "annual_rate": (RATES, RATE),
            "settled": ([True, False, None], pa.bool_()),
            "settled_on": ([*DAYS, date(2030, 1, 1), None], pa.date32()),
            "renews_id": ([*range(600), *[3] * 300, 9999, None], pa.int64()),
            "requested_at": (TIMES, TIME),
            "booked_at": (TIMES, TIME),
            "row_version": ([1, 2, 4], pa.int32()),
        },
    ),
    "raw_application": (
        600,
        {
            "load_id": (None, pa.int64()),
            "application_id": ([1] * 60 + [*range(80), *range(500, 520)], pa.int64()),
            "row_version": (range(1, 8), pa.int32()),
            "customer_id": (CUSTOMERS, pa.int64()),
            "product": (RAW_PRODUCTS, pa.string()),
            "status": ([*APPLICATION_STATUSES, "\tApproved "], pa.string()),
            "amount": (RAW_NUMBERS, pa.string()),
            "annual_rate": (RAW_NUMBERS, pa.string()),
            "biz_date": (RAW_DAYS, pa.string()),
            "remark": (REMARKS, pa.string()),
            "source_db": (["mysql", "postgres"], pa.string()),
            "extracted_at": (TIMES, TIME),
        },
    ),
    "raw_drawdown": (
        500,
        {
            "load_id": (None, pa.int64()),
            "drawdown_id": ([1] * 100 + [*range(500, 700)], pa.int64()),
            "row_version": (range(1, 5), pa.int32()),
            "application_id": ([*APPLICATIONS, *range(510, 530)], pa.int64()),
            "product": (RAW_PRODUCTS, pa.string()),
            "status": ([*DRAWDOWN_STATUSES, " success", " "], pa.string()),
            "amount": (RAW_NUMBERS, pa.string()),
            "draw_date": (RAW_DAYS, pa.string()),
            "deleted": ([False, False, False, None, True], pa.bool_()),
            "extracted_at": (TIMES, TIME),
        },
    ),
    "legacy_application": (
        350,
        {
            "appl_no": (None, pa.int64()),
            "cust_no": (CUSTOMERS, pa.int64()),
            "prod_cd": (["A   ", " B", "    ", "A\t", None], pa.string()),
            "appl_dt": ([*TIMES, *[None] * 20], TIME),
            "stat_cd": (["通过", "通过", "30", "通过 ", None], pa.string()),
            "amt_cents": (
                [*_parse_decimals("10000 -1 999999999999999999"), None],
                pa.decimal128(18, 0),
            ),
            "rate_pct": (
                [*_parse_decimals("12 12.3456 999.9999"), None],
                pa.decimal128(7, 4),
            ),
            "memo": (REMARKS, pa.string()),
        },
    ),
    "customer_profile": (
        60,
        {
            "customer_id": (None, pa.int64()),
            "home_region": (["东岚区", "西", None], pa.string()),
            "home_city": (["同名市", "x", None], pa.string()),
            "segment": (
                ["SALARIED", "SALARIED", "SMALL_BUSINESS", "GIG", None],
                pa.string(),
            ),
            "risk_score": (
                [*_parse_decimals("-1 0 2499.99 2500 5000 6000 9999.99 10000"), None],
                MONEY,
            ),
            "age": ([20, 40, 60, None], pa.int32()),
            "monthly_income": (AMOUNTS, MONEY),
            "phone_token": (
                [*map(str, range(40)), "kiosk", "", "", "", None],
                pa.string(),
            ),
            "device_token": (
                [*map(str, range(40)), *["kiosk"] * 25, "", "", None],
                pa.string(),
            ),
        },
    ),
    "whitelist": (
        80,
        {
            "customer_id": (CUSTOMERS, pa.int64()),
            "list_name": (["target", "pilot", "Target", "名单"], pa.string()),
            "added_on": ([*DAYS, None, None], pa.date32()),
        },
    ),
    "process_event": (
        1500,
        {
            "event_id": (None, pa.int64()),
            "case_id": (APPLICATIONS, pa.int64()),
            "ts": ([*TIMES, None, None], TIME),
            "stage": (STAGES, pa.string()),
            "detail": (["timeout", "Timeout", "", "trace\n" * 500, None], pa.string()),
            "logged_at": (TIMES, TIME),
        },
    ),
}

_LEDGER_LEADING_COLUMNS = {
    "application_id": ([*range(350), *[1] * 40, *[None] * 150], pa.int64()),
    "customer_id": ([1, 1, 1, 2, None], pa.int64()),
    "product": (["A", "A", "A", "B", None], pa.string()),
    "biz_date": ([DAYS[5], DAYS[5], DAYS[6], None], pa.date32()),
}
_LEDGER_TRAILING_COLUMNS = {
    "amount": (AMOUNTS, MONEY),
    "posted_at": (TIMES[55:132], TIME),
}
TABLE_SPECS["ledger_left"] = (
    500,
    {
        **_LEDGER_LEADING_COLUMNS,
        "status": ([*APPLICATION_STATUSES, "99"], pa.string()),
        "line_status": (["ACTIVE", "ACTIVE", "FROZEN", None], pa.string()),
        **_LEDGER_TRAILING_COLUMNS,
    },
)
TABLE_SPECS["ledger_right"] = (
    500,
    {
        **_LEDGER_LEADING_COLUMNS,
        "status_code": (
            ["20", "20", "20", "通过", "30", "99", "20 ", None],
            pa.string(),
        ),
        "line_code": (["L1", "L1", "L1", "l1", None], pa.string()),
        **_LEDGER_TRAILING_COLUMNS,
    },
)

TABLES_WITH_DUPLICATES = (
    "raw_application",
    "raw_drawdown",
    "process_event",
    "ledger_left",
    "ledger_right",
)

STATUS_MAP = {"20": "APPROVED", "通过": "APPROVED", "30": "REJECTED", "L1": "ACTIVE"}

# Bands overlap and leave a gap, and one tier has min_rate greater than max_rate.
TIER_BANDS = {
    "risk_tier": pa.array(["T2", "T1", "T4", "T3"]),
    "lo": pa.array(_parse_decimals("5000 6000 0 2500.01"), MONEY),
    "hi": pa.array(_parse_decimals("7500 10000 2500 5000"), MONEY),
    "min_rate": pa.array(_parse_decimals("0.12 0 0.18 0.1"), RATE),
    "max_rate": pa.array(_parse_decimals("0.18 0.12 0.12 0.2"), RATE),
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all input tables to `output_dir` and return its path."""
    rng = random.Random(seed)
    tables = {
        "status_map": pa.table(
            {"status_code": [*STATUS_MAP], "status": [*STATUS_MAP.values()]}
        ),
        "tier_band": pa.table(TIER_BANDS),
    }
    for name, (n_rows, columns) in TABLE_SPECS.items():
        sampled = pa.table(
            {
                column: pa.array(
                    rng.choices(pool, k=n_rows) if pool else range(n_rows), dtype
                )
                for column, (pool, dtype) in columns.items()
            }
        )
        duplicate_indices = rng.choices(range(n_rows), k=n_rows // 10) + [7] * 30
        tables[name] = (
            sampled.take([*range(n_rows), *duplicate_indices])
            if name in TABLES_WITH_DUPLICATES
            else sampled
        )
    for name, table in tables.items():
        parquet.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
