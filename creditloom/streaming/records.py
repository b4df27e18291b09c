"""Streaming tables built from applications and drawdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.domain import is_paid_out
from creditloom.functions.numbers import change_in_bp, money_sum
from creditloom.operators.joins import semi_join
from creditloom.operators.rows import latest_per_key
from creditloom.plans.ingest.records import get_latest_versions
from creditloom.plans.pricing.changes import PRICE_KEY, PRICE_ORDER, priced_approvals
from creditloom.plans.segments.profiles import with_risk_tier
from creditloom.sources.tables import Tables
from creditloom.sources.versioned_table import VersionedTable
from creditloom.streaming.live_table import StreamingTable


class LatestVersions(StreamingTable):
    """The latest extracted row per application. An older version never overwrites a newer one."""

    sources = {"raw_application": "extracted_at"}
    keys = ("application_id",)

    def prepare(self, raw_applications: DataFrame) -> DataFrame:
        return raw_applications

    def resolve(self, rows: DataFrame) -> DataFrame:
        return get_latest_versions(rows, "application_id")


class PayoutTotals(StreamingTable):
    """Payouts per draw date, product and risk tier. Late bookings count toward their draw date.

    `tables` provides the customer profiles and tier bands, which are reloaded for every batch.
    """

    sources = {"drawdown": "booked_at"}

    def __init__(self, spark: SparkSession, folder: str, tables: Tables):
        super().__init__(spark, folder)
        self._tables = tables

    def prepare(self, drawdowns: DataFrame) -> DataFrame:
        return drawdowns.filter(is_paid_out()).select(
            "drawdown_id",
            "customer_id",
            "draw_date",
            "product",
            F.lit(1).alias("draws"),
            F.col("amount").alias("paid_amount"),
            F.col("amount").alias("largest_amount"),
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.resolve(with_risk_tier(batch_df, self._tables, "drawdown_id"))

    def resolve(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("draw_date", "product", "risk_tier").agg(
            F.sum("draws").alias("draws"),
            money_sum("paid_amount").alias("paid_amount"),
            F.max("largest_amount").alias("largest_amount"),
        )


class PriceRaises(StreamingTable):
    """Customers whose latest approved price for a product is higher than their previous one.

    A separate state table stores the last two approvals per customer and product, which is enough
    to handle out-of-order approvals. Each batch upserts the latest approval of every affected key
    into the result table; if that approval is not a price increase, the key is removed.
    """

    sources = {"credit_application": "updated_at"}
    keys = PRICE_KEY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._approvals = VersionedTable(
            spark, f"{folder}/approvals", self._last_two, PRICE_KEY
        )

    def prepare(self, applications: DataFrame) -> DataFrame:
        approvals = priced_approvals(applications)
        return approvals.select(*PRICE_KEY, "application_id", "biz_date", "annual_rate")

    @staticmethod
    def _last_two(rows: DataFrame) -> DataFrame:
        # Spark pushes the rank limit below the shuffle, so a task emits at most two rows per key.
        recency_window = Window.partitionBy(*PRICE_KEY).orderBy(
            *map(F.desc, PRICE_ORDER)
        )
        ranked = rows.withColumn("recency", F.row_number().over(recency_window))
        return ranked.filter(F.col("recency") <= 2).drop("recency")

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        self._approvals.merge(f"batch-{batch_id}", self._last_two(batch_df))
        affected_keys = batch_df.select(*PRICE_KEY).distinct()
        approvals = self._approvals.read(lambda rows: semi_join(rows, affected_keys))
        recency_window = Window.partitionBy(*PRICE_KEY).orderBy(
            *map(F.desc, PRICE_ORDER)
        )
        return (
            approvals.withColumn(
                "previous_rate", F.lead("annual_rate").over(recency_window)
            )
            .withColumn("recency", F.row_number().over(recency_window))
            .filter(F.col("recency") == 1)
            .drop("recency")
            .withColumn("change_bp", change_in_bp("annual_rate", "previous_rate"))
            .withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        )

    def resolve(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, PRICE_KEY, ["batch_no"]).filter(
            F.col("change_bp") > 0
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_no")
