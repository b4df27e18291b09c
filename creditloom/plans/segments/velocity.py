"""Application velocity per customer, a standard early indicator of credit stress or fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.domain import REJECTED, has_status
from creditloom.functions.dates import epoch_micros
from creditloom.functions.numbers import MONEY_TOTAL
from creditloom.operators.ranges import RangeSum, range_totals

MICROS_PER_DAY = 24 * 3600 * 1_000_000


def _lookback_range(value_col: str, days: int) -> RangeSum:
    return RangeSum(value_col, -days * MICROS_PER_DAY, -1)


def compute_application_velocity(applications: DataFrame) -> DataFrame:
    """Compute the customer's 1-, 7- and 30-day lookback aggregates for each application.

    Applications with a null `customer_id` are dropped. Only strictly earlier applications are
    counted, so each row reflects what was known at application time.
    """
    lookback_ranges = {
        "prior_1d": _lookback_range("one", 1),
        "prior_7d": _lookback_range("one", 7),
        "prior_30d": _lookback_range("one", 30),
        "rejected_30d": _lookback_range("rejected", 30),
        "asked_30d": _lookback_range("amount", 30),
    }
    events = applications.filter(F.col("customer_id").isNotNull()).select(
        "application_id",
        "customer_id",
        "amount",
        epoch_micros("applied_at").alias("moment"),
        F.lit(1).alias("one"),
        has_status(REJECTED).cast("int").alias("rejected"),
    )
    return (
        range_totals(events, ["customer_id"], "moment", lookback_ranges)
        .select("application_id", "customer_id", *lookback_ranges)
        .withColumn("asked_30d", F.col("asked_30d").cast(MONEY_TOTAL))
    )
