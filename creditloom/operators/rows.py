"""Row-level operators: deduplication, union, replication and comparison."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import ColumnOrName

COPIES_PER_BLOCK = 65_536


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    condition: Column | None = None,
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Tied rows must be exact duplicates.

    This is an aggregation, so each task shuffles only one row per key. `condition` filters after
    deduplication: rows that fail it are still ranked, but are shuffled without their payload.
    """
    payload = F.struct(*[name for name in rows.columns if name not in keys])
    latest = F.max_by(
        payload if condition is None else F.when(condition, payload),
        F.struct(*order_by),
    )
    deduped = (
        rows.groupBy(*keys)
        .agg(latest.alias("_newest"))
        .filter(F.col("_newest").isNotNull())
    )
    return deduped.select(*keys, "_newest.*").select(*rows.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_sources(
    sources: Mapping[str, DataFrame], source_col: str = "source_db"
) -> DataFrame:
    """Union DataFrames, keeping duplicates, and record each row's source name in `source_col`."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in sources.items()
    )


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ, with the `side` that has more and its `surplus`.

    The comparison is null-safe. A signed count finds differences in both directions in one shuffle.
    """
    count_diff = F.sum(F.when(F.col("_side") == "RIGHT", 1).otherwise(-1)).alias(
        "_balance"
    )
    return (
        union_sources({"LEFT": left, "RIGHT": right.select(*left.columns)}, "_side")
        .groupBy(*left.columns)
        .agg(count_diff)
        .filter(F.col("_balance") != 0)
        .select(
            *left.columns,
            F.when(F.col("_balance") > 0, "RIGHT").otherwise("LEFT").alias("side"),
            F.abs("_balance").alias("surplus"),
        )
    )


def repeat_rows(
    rows: DataFrame, count_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `copy_no`.

    Copies are first repartitioned in blocks, so a row with a large count is exploded by many tasks.
    """
    count = F.col(count_col)
    start = F.col("_block_start")
    blocks = rows.filter(count > 0).withColumn(
        "_block_start", F.explode(F.sequence(F.lit(1), count, F.lit(block)))
    )
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(
            "copy_no", F.explode(F.sequence(start, F.least(start + block - 1, count)))
        )
        .drop("_block_start", count_col)
    )
