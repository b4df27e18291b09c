"""Shared lending domain definitions: statuses, process stages and related predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decision statuses of a credit application.
APPROVED = "APPROVED"
REJECTED = "REJECTED"
PENDING = "PENDING"

# Statuses of a drawdown.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
PROCESSING = "PROCESSING"

# The stages of the lending process, in order.
APPLY = "APPLY"
REVIEW = "REVIEW"
SIGN = "SIGN"
DISBURSE = "DISBURSE"
STAGES = (APPLY, REVIEW, SIGN, DISBURSE)

# Events that can occur at any point of the process.
CLOSE = "CLOSE"
ERROR = "ERROR"

# Fallback risk tier for customers whose score is missing or outside all bands.
UNTIERED = "UNTIERED"


def has_status(status: str) -> Column:
    """Check whether the `status` column exactly matches the given status."""
    return F.col("status") == status


def is_approved() -> Column:
    """Check whether the application was approved."""
    return has_status(APPROVED)


def is_decided() -> Column:
    """Check whether the application was approved or rejected."""
    return F.col("status").isin(APPROVED, REJECTED)


def is_paid_out() -> Column:
    """Check whether the drawdown was successfully disbursed."""
    return has_status(SUCCESS)


def is_unsettled() -> Column:
    """Check whether the drawdown is not marked as fully repaid (`settled` is false or null)."""
    return ~F.col("settled").eqNullSafe(True)
