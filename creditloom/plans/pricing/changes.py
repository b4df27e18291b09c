"""Changes in each approval's annual rate relative to the customer's previous approval."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.domain import is_approved
from creditloom.functions.columns import all_present, first_matching_name
from creditloom.functions.numbers import change_in_bp
from creditloom.operators.sequences import look_back, nearest

FIRST = "FIRST"
RAISED = "RAISED"
LOWERED = "LOWERED"
SAME = "SAME"

# Partition key and sort order of the price history.
PRICE_KEY = ["customer_id", "product"]
PRICE_ORDER = ["biz_date", "application_id"]


def priced_approvals(applications: DataFrame) -> DataFrame:
    """Filter to approvals with a customer ID and rate. The price history skips all other rows."""
    return applications.filter(
        is_approved() & all_present("customer_id", "annual_rate")
    )


def price_changes(applications: DataFrame) -> DataFrame:
    """Return priced approvals with `previous_rate`, `change_bp` and `price_label` added."""
    with_previous_rate = look_back(
        priced_approvals(applications),
        PRICE_KEY,
        PRICE_ORDER,
        {"previous_rate": nearest("annual_rate")},
    )
    change = change_in_bp("annual_rate", "previous_rate")
    labels = {FIRST: change.isNull(), RAISED: change > 0, LOWERED: change < 0}
    return with_previous_rate.select(
        "*",
        change.alias("change_bp"),
        first_matching_name(labels, SAME).alias("price_label"),
    )
