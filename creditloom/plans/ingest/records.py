"""Column types and validation rules for ingested applications and drawdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from creditloom.functions.numbers import MONEY, RATE
from creditloom.operators.cleaning import Rules, clean_records
from creditloom.operators.rows import latest_per_key

# Ordering columns for deduplication: the row that sorts highest is the record's latest version.
VERSION_ORDER = ("row_version", "load_id")

CODE_TYPES = {"product": StringType(), "status": StringType()}
DRAWDOWN_TYPES = {**CODE_TYPES, "amount": MONEY, "draw_date": DateType()}
APPLICATION_TYPES = {
    **CODE_TYPES,
    "amount": MONEY,
    "annual_rate": RATE,
    "biz_date": DateType(),
    "remark": StringType(),
}


def get_latest_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each key, whether or not that row is valid."""
    return latest_per_key(df, [key], VERSION_ORDER)


def clean_applications(raw: DataFrame) -> DataFrame:
    """Clean and cast applications, preserving the original strings in the `raw` column."""
    return clean_records(raw, APPLICATION_TYPES, CODE_TYPES)


def clean_drawdowns(raw: DataFrame) -> DataFrame:
    """Clean and cast drawdowns, preserving the original strings in the `raw` column."""
    return clean_records(raw, DRAWDOWN_TYPES, CODE_TYPES)


def _record_rules(date_col: str) -> Rules:
    return {
        "status_present": F.col("status").isNotNull(),
        "amount_positive": F.col("amount") > 0,
        "date_valid": F.col(date_col).isNotNull(),
    }


def application_rules() -> Rules:
    """Return the rules a cleaned application must pass to be included in any metric."""
    return {
        "customer_present": F.col("customer_id").isNotNull(),
        **_record_rules("biz_date"),
    }


def drawdown_rules() -> Rules:
    """Return the rules a cleaned drawdown must pass to be included in any metric."""
    return _record_rules("draw_date")
