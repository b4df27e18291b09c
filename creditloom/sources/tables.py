"""The lender's input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "credit_application": """
        application_id bigint, customer_id bigint, product string, biz_date date, status string,
        amount decimal(18,2), annual_rate decimal(9,6), channel string, reject_reason string,
        remark string, applied_at timestamp_ntz, updated_at timestamp_ntz, row_version int""",
    "drawdown": """
        drawdown_id bigint, application_id bigint, customer_id bigint, product string,
        draw_date date, status string, amount decimal(18,2), annual_rate decimal(9,6),
        settled boolean, settled_on date, renews_id bigint, requested_at timestamp_ntz,
        booked_at timestamp_ntz, row_version int""",
    "raw_application": """
        load_id bigint, application_id bigint, row_version int, customer_id bigint, product string,
        status string, amount string, annual_rate string, biz_date string, remark string,
        source_db string, extracted_at timestamp_ntz""",
    "raw_drawdown": """
        load_id bigint, drawdown_id bigint, row_version int, application_id bigint, product string,
        status string, amount string, draw_date string, deleted boolean,
        extracted_at timestamp_ntz""",
    "legacy_application": """
        appl_no bigint, cust_no bigint, prod_cd string, appl_dt timestamp_ntz, stat_cd string,
        amt_cents decimal(18,0), rate_pct decimal(7,4), memo string""",
    "ledger_left": """
        application_id bigint, customer_id bigint, product string, biz_date date, status string,
        line_status string, amount decimal(18,2), posted_at timestamp_ntz""",
    "ledger_right": """
        application_id bigint, customer_id bigint, product string, biz_date date,
        status_code string, line_code string, amount decimal(18,2), posted_at timestamp_ntz""",
    "status_map": "status_code string, status string",
    "customer_profile": """
        customer_id bigint, home_region string, home_city string, segment string,
        risk_score decimal(18,2), age int, monthly_income decimal(18,2), phone_token string,
        device_token string""",
    "tier_band": """
        risk_tier string, lo decimal(18,2), hi decimal(18,2), min_rate decimal(9,6),
        max_rate decimal(9,6)""",
    "whitelist": "customer_id bigint, list_name string, added_on date",
    "process_event": """
        event_id bigint, case_id bigint, ts timestamp_ntz, stage string, detail string,
        logged_at timestamp_ntz""",
}


class Tables(Protocol):
    """Input tables keyed by name, such as a `ParquetTables` or a plain dict of DataFrames."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetTables:
    """Input tables stored under `folder` as `<name>.parquet` files or directories."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
