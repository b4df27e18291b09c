"""Filters built at run time. They compare bare columns with literals for predicate pushdown."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import all_of, matching_condition_names
from creditloom.functions.dates import day_of, timestamp_ntz_literal

Criteria = Sequence[Mapping[str, Any]]


def _is_in(column: Column, values: Sequence[Any]) -> Column:
    if isinstance(values, str):
        raise ValueError(f"'in' takes a list of values, not the text {values!r}")
    return column.isin(list(values))


def _in_range(column: Column, bounds: Sequence[Any]) -> Column:
    lower, upper = bounds
    condition = column.isNotNull()
    if lower is not None:
        condition &= column >= F.lit(lower)
    if upper is not None:
        condition &= column < F.lit(upper)
    return condition


_PREDICATE_BUILDERS = {
    "equals": lambda column, value: column == F.lit(value),
    "in": _is_in,
    "range": _in_range,
    "is_null": lambda column, expect_null: (
        column.isNull() if expect_null else column.isNotNull()
    ),
}


def build_predicate(criteria: Criteria, columns: Sequence[str]) -> Column:
    """Combine all criteria with AND into one predicate, which is true if there are none.

    Each criterion is a plain mapping, as read from JSON, with a `column` and one operator.

        {"column": "home_region", "equals": "north"}
        {"column": "segment", "in": ["SALARIED", "GIG"]}
        {"column": "risk_score", "range": [5000, 10000]}
        {"column": "risk_score", "is_null": true}

    A range includes its lower bound and excludes its upper bound; null means unbounded. Values are
    never interpolated into SQL. An unknown column or operator raises ValueError.
    """
    conditions = []
    for criterion in criteria:
        name = criterion.get("column")
        operators = criterion.keys() - {"column"}
        if name not in columns:
            raise ValueError(
                f"unknown column {name!r}; choose from {', '.join(columns)}"
            )
        if len(operators) != 1 or not operators <= _PREDICATE_BUILDERS.keys():
            raise ValueError(
                f"criterion on {name!r} needs exactly one of {', '.join(_PREDICATE_BUILDERS)}"
            )
        operator = operators.pop()
        conditions.append(
            _PREDICATE_BUILDERS[operator](F.col(name), criterion[operator])
        )
    return all_of(conditions)


def filter_by_profile(profiles: DataFrame, criteria: Criteria) -> DataFrame:
    """Keep the rows that meet every criterion; see `build_predicate`."""
    return profiles.filter(build_predicate(criteria, profiles.columns))


def select_groups(profiles: DataFrame, groups: Mapping[str, Criteria]) -> DataFrame:
    """Return each row once per matching criteria set (`criteria_name`), in a single scan."""
    matching_groups = matching_condition_names(
        {name: build_predicate(c, profiles.columns) for name, c in groups.items()}
    )
    return profiles.select(F.explode(matching_groups).alias("criteria_name"), "*")


def filter_products(rows: DataFrame, products: Sequence[str] | None) -> DataFrame:
    """Keep the rows for the given products; None keeps all rows."""
    return rows if products is None else rows.filter(_is_in(F.col("product"), products))


def day_window(end_date: date, days: int = 1) -> tuple[datetime, datetime]:
    """Return the inclusive start and exclusive end of the `days` days ending on `end_date`."""
    if days < 1:
        raise ValueError("days must be at least 1")
    end = datetime.combine(end_date + timedelta(1), time.min)
    return end - timedelta(days), end


def on_days(time_col: str, days: Sequence[date]) -> Column:
    """Build a predicate for timestamps on any of `days`. Their overall range is pushed down."""
    if not days:
        return F.lit(False)
    start = day_window(min(days))[0]
    end = day_window(max(days))[1]
    timestamp = F.col(time_col)
    return (
        (timestamp >= timestamp_ntz_literal(start))
        & (timestamp < timestamp_ntz_literal(end))
        & day_of(timestamp).isin(*days)
    )


def extract_daily(
    rows: DataFrame,
    time_col: str,
    end_date: date,
    days: int = 1,
    products: Sequence[str] | None = None,
) -> DataFrame:
    """Filter rows to the given products and the `days` calendar days ending on `end_date`."""
    start, end = day_window(end_date, days)
    in_window = (F.col(time_col) >= timestamp_ntz_literal(start)) & (
        F.col(time_col) < timestamp_ntz_literal(end)
    )
    return filter_products(rows, products).filter(in_window)
