"""Helpers for money, rates and ratios. Amounts use exact decimals; only ratios use doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from creditloom.functions.columns import ColumnOrName, as_column
from creditloom.functions.text import strip_padding

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(9, 6)
BASIS_POINTS = DecimalType(12, 2)

DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

_RATIO_METADATA = {"display": "percent"}


def parse_decimal(text: ColumnOrName, decimal_type: DecimalType) -> Column:
    """Parse a plain numeric string as a decimal, rounding half away from zero.

    Separators, units, exponents, full-width digits and overflow yield null, because quarantining
    a record is safer than guessing at an ambiguous value such as `1,200`.
    """
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(decimal_type))


def to_money(text: ColumnOrName) -> Column:
    """Trim and parse a string as an amount with two decimal places; return null if invalid."""
    return parse_decimal(strip_padding(text), MONEY)


def coalesce_money(amount: ColumnOrName) -> Column:
    """Cast an amount to `MONEY_TOTAL`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum over rows matching `where`, ignoring nulls and defaulting to 0."""
    return coalesce_money(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding; return null if the denominator is 0 or either operand is null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def mark_ratio(fraction: ColumnOrName, name: str) -> Column:
    """Alias a fraction with metadata that makes sheets and workbooks display it as a percentage."""
    return as_column(fraction).alias(name, metadata=_RATIO_METADATA)


def ratio(name: str, numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a `safe_ratio` aliased as `name` and marked for display as a percentage."""
    return mark_ratio(safe_ratio(numerator, denominator), name)


def is_ratio(field: StructField) -> bool:
    """Check whether the field has the metadata set by `mark_ratio`."""
    return _RATIO_METADATA.items() <= field.metadata.items()


def format_percent(fraction: ColumnOrName, scale: int = 2) -> Column:
    """Format a fraction as a percentage string such as `12.35%`.

    Rounding uses decimals to avoid floating-point error: as a double, 0.285 is slightly smaller
    than its exact value.
    """
    percent = F.round(as_column(fraction).try_cast(DecimalType(32, 10)) * 100, scale)
    return F.concat(percent.cast("string"), F.lit("%"))


def change_in_bp(rate: ColumnOrName, previous_rate: ColumnOrName) -> Column:
    """Return the exact change from `previous_rate` to `rate` in basis points."""
    return ((as_column(rate) - as_column(previous_rate)) * 10000).cast(BASIS_POINTS)
