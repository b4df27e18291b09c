"""Baseline model queries over a directory of Parquet input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.models import clusters, propensity, tiers, volume
from creditloom.sources.tables import ParquetTables


def approval_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict the approval probability of recent decided applications, training on earlier ones."""
    tables = ParquetTables(spark, data_dir)
    return propensity.approval_scores(
        tables["credit_application"], tables["customer_profile"], score_from
    )


def draw_propensity_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 3, 15)
) -> DataFrame:
    """Predict the probability that each recent approval is drawn within 14 days."""
    tables = ParquetTables(spark, data_dir)
    return propensity.draw_scores(
        tables["credit_application"],
        tables["drawdown"],
        tables["customer_profile"],
        score_from,
    )


def learn_tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the four score bands that best separate approved from rejected applications."""
    tables = ParquetTables(spark, data_dir)
    return tiers.learn_tier_cutoffs(
        tables["credit_application"], tables["customer_profile"]
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to six k-means clusters based on risk score, age and income."""
    return clusters.customer_clusters(
        ParquetTables(spark, data_dir)["customer_profile"]
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 4, 17)
) -> DataFrame:
    """Return two weeks of forecast and actual daily application counts per product and channel."""
    return volume.volume_forecast(
        ParquetTables(spark, data_dir)["credit_application"], start_date
    )
