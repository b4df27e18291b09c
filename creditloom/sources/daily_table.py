"""Parquet tables partitioned by business date, where a rerun overwrites only its own dates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.columns import holds
from creditloom.functions.dates import month_of
from creditloom.operators.joins import anti_join
from creditloom.runtime import fits_broadcast
from creditloom.scope import FULL_SCOPE, Scope
from creditloom.sources.files import TABLE_FILE, Folder

_MONTH_PARTITION_COLUMN = "filed_month"
_STAGED, _PENDING = "_staged-", "pending"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DailyTable:
    """A plain Parquet table partitioned by the date column `day`.

    Set `by_month` to partition by month instead, which avoids small files for summaries with few
    rows per day. Rows are still replaced at daily granularity. Concurrent writers to the same
    directory are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, day: str, by_month: bool = False
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.day = day
        self._by_month = by_month
        self._filed_by = _MONTH_PARTITION_COLUMN if by_month else day

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> DailyTable:
        """Open an existing table using the layout stored in its metadata."""
        return cls(spark, path, **Folder(spark, path).table_layout())

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._folder.has(TABLE_FILE)

    def read(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read the rows in `scope`, scanning only the partitions for its dates."""
        return scope.select(self._read_folders(scope), self.day)

    def replace(self, rows: DataFrame, scope: Scope = FULL_SCOPE) -> None:
        """Overwrite the data within `scope` with `rows`, even if `rows` is empty.

        Outside the scope, input rows are ignored and existing rows are preserved. If preserved and
        replaced rows share a partition, its new contents are first staged in the table directory.
        If a run is interrupted during the overwrite, the next one recovers from the staged data.
        """

        def filter_out_of_scope(existing_df: DataFrame) -> DataFrame:
            return existing_df.filter(~holds(scope.covers(self.day)))

        is_partial_overwrite = scope.products is not None or (
            self._by_month and scope.days is not None
        )
        self._rewrite(
            scope.select(rows, self.day),
            scope,
            filter_out_of_scope if is_partial_overwrite else None,
        )

    def exchange(
        self, keys_df: DataFrame, rows: DataFrame, days: Sequence[date]
    ) -> None:
        """Delete existing rows matching `keys_df` and insert `rows`, staging as in `replace`.

        Only the partitions for `days` are read, so it must cover all deleted and inserted rows.
        """
        self.revise(rows, days, lambda existing_df: anti_join(existing_df, keys_df))

    def revise(
        self,
        rows: DataFrame,
        days: Sequence[date] | None,
        retain_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Like `exchange`, but `retain_fn` selects the existing rows to keep for `days`."""
        self._rewrite(rows, Scope(days), retain_fn)

    def _rewrite(
        self,
        rows: DataFrame,
        scope: Scope,
        retain_fn: Callable[[DataFrame], DataFrame] | None,
    ) -> None:
        """Overwrite the scope's partitions with `rows` plus existing rows kept by `retain_fn`."""
        self._folder.claim_for_table(rows.schema, day=self.day, by_month=self._by_month)
        for name in self._folder.names():
            if name.startswith(_STAGED) and self._folder.has(f"{name}/{_PENDING}"):
                self._swap_in(name)

        old_files = self._one_file_per_folder(scope)
        if old_files and retain_fn:
            retained_df = retain_fn(self._read_folders(scope))
            with self._folder.work_folder(_STAGED) as staging_dir:
                rows.unionByName(retained_df).write.parquet(
                    f"{self._folder.path}/{staging_dir}/rows"
                )
                self._folder.write_text(f"{staging_dir}/{_PENDING}")
                self._swap_in(staging_dir)
        else:
            self._overwrite_folders(rows)

        # Dynamic overwrite skips partitions that received no rows, so clear their stale files.
        empty_df = rows.drop(self._filed_by).limit(0)
        for name, old_file in old_files.items():
            if self._folder.has(old_file):
                empty_df.write.parquet(f"{self._folder.path}/{name}", "overwrite")

    def _swap_in(self, staging_dir: str) -> None:
        reader = self._spark.read.schema(self._folder.table_schema())
        self._overwrite_folders(
            reader.parquet(f"{self._folder.path}/{staging_dir}/rows")
        )
        self._folder.move(f"{staging_dir}/{_PENDING}", f"{staging_dir}/done")

    def _overwrite_folders(self, rows: DataFrame) -> None:
        df = (
            rows.withColumn(_MONTH_PARTITION_COLUMN, month_of(self.day))
            if self._by_month
            else rows
        )
        writer = self._spread(df).write.partitionBy(self._filed_by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path, "overwrite"
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition to limit files per partition, splitting large partitions across tasks."""
        if not self._by_month and fits_broadcast(df):
            # The data is too small to overload a task, so parallelize file creation over all cores.
            return df.repartition(
                self._spark.sparkContext.defaultParallelism, self._filed_by
            )
        return df.hint("rebalance", self._filed_by)

    def _folders(self, scope: Scope) -> list[str]:
        """List the existing partition directories that may contain rows for the scope's dates."""
        if scope.days is None:
            return [
                name
                for name in self._folder.names()
                if name.startswith(f"{self._filed_by}=")
            ]
        values = sorted(
            {day.replace(day=1) if self._by_month else day for day in scope.days}
        )
        names = [f"{self._filed_by}={value}" for value in (*values, _NULL_PARTITION)]
        return list(filter(self._folder.has, names))

    def _read_folders(self, scope: Scope) -> DataFrame:
        root = self._folder.path
        schema = self._folder.table_schema()
        paths = (
            [root]
            if scope.days is None
            else [f"{root}/{n}" for n in self._folders(scope)]
        )
        df = self._spark.read.schema(schema).option("basePath", root).parquet(*paths)
        return df.select(*schema.names)

    def _one_file_per_folder(self, scope: Scope) -> dict[str, str]:
        """Map each existing partition directory in `scope` to one of its data files."""
        first_files = {
            name: self._folder.first_name(name, ".parquet")
            for name in self._folders(scope)
        }
        return {name: f"{name}/{file}" for name, file in first_files.items() if file}
