"""Skew-aware joins for detail tables dominated by a hot key or by null keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import all_present, holds
from creditloom.operators.skew import HotKeys, find_hot_keys
from creditloom.runtime import fits_broadcast

_SALT = "_salt"


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `dimension` on `keys`; `how` is `left` or `inner`.

    If either side is within the session's broadcast threshold, the other is never fully shuffled.
    Otherwise hot keys are salted to spread their facts across tasks, and only those keys' dimension
    rows are replicated. `spread_by` names columns that distinguish facts with the same key; omit it
    if they may be duplicates. If `facts` is expensive to compute, pass a cheaper DataFrame as
    `sample_from` for hot key detection.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    if fits_broadcast(facts):
        filtered_dimension = dimension.join(
            F.broadcast(facts.select(*keys)), list(keys), "left_semi"
        )
        return facts.join(filtered_dimension, list(keys), how)
    hot_keys = find_hot_keys(facts if sample_from is None else sample_from, keys)
    if not hot_keys:
        return facts.join(dimension, list(keys), how)
    salted_facts = facts.withColumn(_SALT, hot_keys.salt(spread_by))
    replicated_dimension = dimension.withColumn(_SALT, hot_keys.every_salt())
    return salted_facts.join(replicated_dimension, [*keys, _SALT], how).drop(_SALT)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `rows` that match one of the distinct `keys`, joining on all columns of `keys`.

    If the keys are within the session's broadcast threshold, the rows are filtered without a
    shuffle. Pass materialized keys so that their size is known.
    """
    join_keys = F.broadcast(keys) if fits_broadcast(keys) else keys
    return rows.join(join_keys, keys.columns, "left_semi").select(*rows.columns)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `rows` with no match in `keys`; the complement of `semi_join`."""
    join_keys = F.broadcast(keys) if fits_broadcast(keys) else keys
    return rows.join(join_keys, keys.columns, "left_anti").select(*rows.columns)


def _with_join_keys(
    rows: DataFrame,
    side: str,
    keys: Sequence[str],
    is_joinable: Column,
    salt: Column,
    hot_keys: HotKeys,
) -> DataFrame:
    """Pack one side's columns into a struct alongside its join keys.

    Rows that cannot match get null keys and are salted by row hash to avoid a skewed partition.
    """
    return rows.withColumn(_SALT, salt).select(
        *[F.when(is_joinable, F.col(key)).alias(key) for key in keys],
        F.when(is_joinable, F.col(_SALT)).otherwise(F.hash(*rows.columns)).alias(_SALT),
        F.struct(*rows.columns).alias(side),
        (is_joinable & hot_keys.is_hot()).alias(f"_{side}_is_hot"),
    )


def outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match: Column | None = None,
) -> DataFrame:
    """Outer join two DataFrames on `keys`; `how` is `left`, `right` or `full`.

    `match` is a predicate on right rows. It restricts which rows match without filtering any out,
    like a condition marked `(+)` in Oracle or one in a standard ON clause. Null keys never match.
    The result has the struct columns `left` and `right`, null for a missing side.

    Put the side with many rows per key on the right: its hot keys are salted across tasks.
    """
    if how not in ("left", "right", "full"):
        raise ValueError(f"how must be 'left', 'right' or 'full', not {how!r}")
    has_keys = all_present(*keys)
    is_joinable = has_keys if match is None else has_keys & holds(match)
    hot_keys = find_hot_keys(right.filter(is_joinable), keys)
    joined = _with_join_keys(
        left, "left", keys, has_keys, hot_keys.every_salt(), hot_keys
    ).join(
        _with_join_keys(
            right, "right", keys, is_joinable, hot_keys.salt(right.columns), hot_keys
        ),
        [*keys, _SALT],
        how,
    )
    # A hot key is known to have matches, so drop any unmatched replicas of its left rows.
    is_unmatched_replica = holds("_left_is_hot") & F.col("right").isNull()
    return joined.filter(~is_unmatched_replica).select("left", "right")
