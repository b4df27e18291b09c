"""Small helpers for naming and combining columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_present(*columns: ColumnOrName) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def holds(condition: ColumnOrName) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def differs(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Check whether two columns differ, using a null-safe comparison."""
    return ~as_column(first).eqNullSafe(as_column(second))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    name_exprs = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*name_exprs)).cast("array<string>")


def first_matching_name(conditions: dict[str, Column], default: str) -> Column:
    """Return the first name whose condition is true, or `default` if none match."""
    name_exprs = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*name_exprs, F.lit(default))
