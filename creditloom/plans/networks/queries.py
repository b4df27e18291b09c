"""Linked account and loan renewal queries over a directory of Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.networks import links
from creditloom.sources.tables import ParquetTables


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by shared phone or device and compute each group's unsettled balance."""
    tables = ParquetTables(spark, data_dir)
    return links.linked_customer_groups(tables["customer_profile"], tables["drawdown"])


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each payout to its original loan, with the debt's age and cumulative rate change."""
    return links.renewal_chains(ParquetTables(spark, data_dir)["drawdown"])


def loan_book_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the unsettled balance by booked and true age to show debt re-aged by renewals."""
    return links.loan_book_aging(ParquetTables(spark, data_dir)["drawdown"])
