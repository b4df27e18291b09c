"""Application status history (SCD Type 2) for audit and point-in-time reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.columns import differs
from creditloom.functions.dates import day_of
from creditloom.functions.text import clean_code
from creditloom.operators.calendar import (
    explode_count_movements,
    calendar_days_subquery,
    roll_forward,
)
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import latest_per_key, union_by_name
from creditloom.operators.sequences import look_ahead, nearest, number_runs
from creditloom.operators.skew import HotKeys, find_hot_keys
from creditloom.plans.ingest.records import VERSION_ORDER
from creditloom.plans.upkeep.merges import Batch
from creditloom.runtime import cached
from creditloom.sources.versioned_table import VersionedTable

_KEY, _ORDER = ["application_id"], ["row_version"]


def status_periods(versions: DataFrame) -> DataFrame:
    """Collapse each application's consecutive versions with the same status into one period.

    `versions` must have one row per application and version. A period runs from its `from_version`
    up to that of the next period, and the last period is marked as current.
    """
    return find_hot_keys(versions, _KEY, _ORDER).apart(versions, _build_status_periods)


def _build_status_periods(versions: DataFrame, hot: HotKeys) -> DataFrame:
    runs = (
        number_runs(versions, _KEY, _ORDER, "status", differs, hot)
        .groupBy(*_KEY, "run_no", "status")
        .agg(
            F.min("row_version").alias("row_version"),
            F.count("*").alias("versions"),
            F.min("extracted_at").alias("first_seen"),
        )
    )
    return look_ahead(
        runs, _KEY, _ORDER, {"until_version": nearest("row_version")}, hot
    ).select(
        *_KEY,
        F.col("row_version").alias("from_version"),
        "until_version",
        "status",
        "versions",
        "first_seen",
        F.col("until_version").isNull().alias("is_current"),
    )


def build_daily_status_snapshot(raw: DataFrame) -> DataFrame:
    """Count applications per status as of the end of each extraction date.

    Counts are point-in-time: each application uses the latest version extracted by that date.
    `entered` and `exited` count the applications that moved into or out of a status that day.
    """
    version = F.struct(*VERSION_ORDER, clean_code("status").alias("status"))
    # Wrap the status in a struct so `lag` distinguishes a null status from a missing previous row.
    status_struct = F.struct("status")
    window = Window.partitionBy(*_KEY).orderBy("pull_date")
    changes = (
        raw.groupBy(*_KEY, day_of("extracted_at").alias("pull_date"))
        .agg(F.max(version).alias("version"))
        .withColumn("status", F.max("version").over(window).status)
        .withColumn(
            "is_change", differs(status_struct, F.lag(status_struct).over(window))
        )
        .filter("is_change")
        .withColumn("next_change", F.lead("pull_date").over(window))
    )
    movements = explode_count_movements(
        {"entered": F.col("pull_date"), "exited": F.col("next_change")}
    )
    return roll_forward(
        changes.select("status", movements),
        raw.select(clean_code("status").alias("status")).distinct(),
        calendar_days_subquery(raw, day_of("extracted_at")),
        {"applications": F.col("entered") - F.col("exited")},
    )


class StatusHistory:
    """The status periods table and the versions table it is derived from.

    A late-arriving version can split or combine existing periods, so a merge recomputes all periods
    for the applications in its batch. Other applications are left unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = VersionedTable(
            spark, f"{folder}/status_versions", self._last_loads, _KEY
        )
        self.periods = VersionedTable(
            spark, f"{folder}/status_periods", self._live_periods, _KEY
        )

    @staticmethod
    def _last_loads(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, [*_KEY, *_ORDER], ["load_id"])

    @staticmethod
    def _live_periods(rows: DataFrame) -> DataFrame:
        latest = latest_per_key(rows, [*_KEY, "from_version"], ["merge_no", "is_live"])
        return latest.filter("is_live")

    def merge(self, batch: Batch) -> None:
        """Merge a batch of extracted rows into the history, unless it was already applied."""
        applied_batches = self.periods.applied_batches()
        if batch.name in applied_batches:
            return
        status = clean_code("status").alias("status")
        incoming = batch.rows.select(*_KEY, *_ORDER, "load_id", status, "extracted_at")
        self.versions.merge(batch.name, self._last_loads(incoming))
        affected_keys = incoming.select(*_KEY).distinct()

        def filter_affected(rows: DataFrame) -> DataFrame:
            return (
                lookup_join(rows, affected_keys, _KEY, rows.columns, how="inner")
                if applied_batches
                else rows
            )

        with cached(self.versions.read(filter_affected)) as versions:
            changes = status_periods(versions).withColumn("is_live", F.lit(True))
            if applied_batches:
                stale_periods = self.periods.read(filter_affected).select(
                    *_KEY, "from_version"
                )
                changes = union_by_name(
                    [changes, stale_periods.withColumn("is_live", F.lit(False))]
                )
            self.periods.merge(
                batch.name, changes.withColumn("merge_no", F.lit(len(applied_batches)))
            )

    def read(self) -> DataFrame:
        """Return all periods as of the latest merge; see `status_periods`."""
        return self.periods.read().drop("merge_no", "is_live")


def run_history_merge(
    spark: SparkSession, out: str, batches: Sequence[Batch]
) -> StatusHistory:
    """Merge any unapplied batches into the status history stored in `out`."""
    history = StatusHistory(spark, out)
    for batch in batches:
        history.merge(batch)
    return history
