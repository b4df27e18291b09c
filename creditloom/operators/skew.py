"""Detection of hot keys that are too large for one task, so joins and windows can split them.

A broker's pooled account or a kiosk's device can account for a third of a table. One narrow,
pre-aggregated pass draws a fixed-size sample to identify such keys. The sample only affects
partitioning: results are the same whichever keys it finds.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructType

from creditloom.runtime import (
    estimate_size_bytes,
    materialize,
    get_shuffle_partitions,
    spread,
)

# Sampled rows per shuffle task. A key with more than half a task's rows is hot, and is split into
# slices of an eighth of a task each.
SAMPLES_PER_TASK = 64
HOT_KEY_MIN_SAMPLES = 32
SAMPLES_PER_SLICE = 8

# The shuffle partition count used for sampling is clamped to this range, which bounds the sample
# size, the number of hot keys (2 per task) and the number of split points (8 per task).
MIN_TASKS, MAX_TASKS = 8, 4096

# Larger inputs are first downsampled to about this size, but never below this fraction.
PRESAMPLE_TARGET_BYTES = 256 * 2**20
MIN_PRESAMPLE_FRACTION = 0.001

_FINGERPRINT = "_fingerprint"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys and the split points that range-partition each into even slices.

    Applies to any DataFrame with the same key and ordering columns. Falsy if no key is hot.
    Keys are identified by their hashes (`fingerprints`), and a single integer key also by `ids`.
    `row_count` is the estimated row count of the whole table.
    """

    key_schema: StructType
    cut_schema: StructType
    fingerprints: tuple[int, ...]
    cuts: tuple[dict, ...]
    pieces: int
    ids: tuple[int | None, ...] = ()
    row_count: int = 0

    def __bool__(self) -> bool:
        return bool(self.fingerprints)

    def _fingerprint(self) -> Column:
        return F.xxhash64(
            *[F.col(key.name).try_cast(key.dataType) for key in self.key_schema]
        )

    def is_hot(self) -> Column:
        """Return a non-null predicate for hot-key rows. With `ids`, it supports filter pushdown."""
        if not self.ids:
            return self._fingerprint().isin(list(self.fingerprints))
        key = F.col(self.key_schema.names[0])
        is_hot_id = key.isin([value for value in self.ids if value is not None])
        return (
            key.isNull() | is_hot_id
            if None in self.ids
            else key.isNotNull() & is_hot_id
        )

    def salt(self, salt_cols: Sequence[str] = ()) -> Column:
        """Return a salt in [0, `pieces`) hashed from `salt_cols` for hot keys, and 0 for others.

        If no columns distinguish the rows, omit `salt_cols` to use the input partition id. Either
        way, a retried task assigns each row the same salt.
        """
        salt_source = F.xxhash64(*salt_cols) if salt_cols else F.spark_partition_id()
        return F.when(
            self.is_hot(), F.pmod(salt_source, F.lit(self.pieces)).cast("int")
        ).otherwise(0)

    def every_salt(self) -> Column:
        """Return a generator column that replicates a row for each possible `salt` of its key."""
        return F.explode(
            F.sequence(F.lit(0), F.when(self.is_hot(), self.pieces - 1).otherwise(0))
        )

    def with_slice(self, rows: DataFrame, slice_col: str) -> DataFrame:
        """Add a column with each hot-key row's slice index in sort order, and 0 for other keys.

        The index is found by binary search over the split points. Each iteration is a separate
        projection, which keeps the search within whole-stage codegen.
        """
        splits = F.from_json(
            F.lit(json.dumps(self.cuts)), ArrayType(self.cut_schema), _JSON_OPTIONS
        )
        sort_key = F.struct(
            self._fingerprint().alias(_FINGERPRINT), *self.cut_schema.names[1:]
        )
        rows = rows.withColumns(
            {"_place": F.when(self.is_hot(), sort_key), slice_col: F.lit(0)}
        )
        index = F.col(slice_col)
        sort_key = F.col("_place")
        for power in reversed(range(len(self.cuts).bit_length())):
            reaches_split = sort_key >= F.get(splits, index + (2**power - 1))
            rows = rows.withColumn(
                slice_col, F.when(reaches_split, index + 2**power).otherwise(index)
            )
        return rows.drop("_place")

    def apart(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, HotKeys], DataFrame],
        store_hot_rows: bool = False,
    ) -> DataFrame:
        """Apply a per-key `transform` to regular and hot keys separately, and union the results.

        Regular keys are shuffled once, into a partition count that scales with the table size, and
        need no further shuffle for any aggregate or window.

        `transform` receives the rows and the hot keys among them. If it makes several passes over
        hot keys, `store_hot_rows` materializes them to avoid rescans; keep `rows` narrow.
        """
        if not self:
            return transform(spread(rows, self.key_schema.names, self.row_count), self)
        regular_result = replace(self, fingerprints=(), ids=()).apart(
            rows.filter(~self.is_hot()), transform
        )
        hot_rows = rows.filter(self.is_hot())
        hot_rows = materialize(hot_rows, "hot-rows") if store_hot_rows else hot_rows
        return regular_result.unionByName(transform(hot_rows, self))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> HotKeys:
    """Sample `rows` and return the hot keys, with split points on the `order_by` columns.

    A random value assigns each row to one of a fixed number of buckets, and each bucket keeps the
    row with the lowest value. This gives a uniform sample in one pass, without counting first.
    """
    num_tasks = min(
        max(get_shuffle_partitions(rows.sparkSession), MIN_TASKS), MAX_TASKS
    )
    has_integer_key = len(keys) == 1 and isinstance(
        rows.schema[keys[0]].dataType, IntegralType
    )
    key_id = (F.col(keys[0]) if has_integer_key else F.lit(0)).alias("_key_id")
    candidates = rows.select(F.xxhash64(*keys).alias(_FINGERPRINT), *order_by, key_id)
    sort_keys = candidates.drop("_key_id")
    fraction = max(
        PRESAMPLE_TARGET_BYTES
        / max(estimate_size_bytes(sort_keys), PRESAMPLE_TARGET_BYTES),
        MIN_PRESAMPLE_FRACTION,
    )
    sample = (
        candidates.withColumn("_lot", F.rand(seed=0) / fraction)
        .filter(F.col("_lot") < 1)
        .groupBy(F.floor(F.col("_lot") * (num_tasks * SAMPLES_PER_TASK)))
        .agg(
            F.count("*").alias("_lots"),
            *[F.min_by(name, "_lot").alias(name) for name in candidates.columns],
        )
    )
    sorted_samples = F.sort_array(F.collect_list(F.struct(*sort_keys.columns)))
    splits = F.filter(
        sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    hot_key = F.when(
        F.col("samples") > HOT_KEY_MIN_SAMPLES,
        F.struct(_FINGERPRINT, "_key_id", "cuts"),
    )
    presample_count, hot_keys = (
        sample.groupBy(_FINGERPRINT, "_key_id")
        .agg(
            F.sum("_lots").alias("lots"),
            F.count("*").alias("samples"),
            F.to_json(splits, _JSON_OPTIONS).alias("cuts"),
        )
        .agg(F.sum("lots"), F.collect_list(hot_key))
        .first()
    )
    splits_by_key = {
        row[_FINGERPRINT]: json.loads(row.cuts) for row in sorted(hot_keys)
    }
    return HotKeys(
        key_schema=StructType([rows.schema[key] for key in keys]).toNullable(),
        cut_schema=sort_keys.schema,
        fingerprints=tuple(splits_by_key),
        cuts=tuple(
            split for key_splits in splits_by_key.values() for split in key_splits
        ),
        pieces=max(map(len, splits_by_key.values()), default=1),
        ids=tuple(row["_key_id"] for row in hot_keys) if has_integer_key else (),
        row_count=round((presample_count or 0) / fraction),
    )
