"""Helpers for applying a function to each group of rows as an Arrow table.

Spark uses a function's argument count to decide whether to also pass the grouping key, and
miscounts for methods and partial functions. These wrappers always pass only the tables.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType


def per_group(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each group. Groups must be of bounded size."""
    return groups.applyInArrow(lambda table: func(table), schema)


def apply_cogrouped(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup both sides by key and apply `func` to each pair of tables; one may be empty."""
    return left.cogroup(right).applyInArrow(lambda lhs, rhs: func(lhs, rhs), schema)
