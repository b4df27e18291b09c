"""Control check queries that run against a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.codes import StatusMap
from creditloom.plans.controls import migration, payouts, process_records
from creditloom.sources.tables import ParquetTables

PARALLEL_RUN_START = date(2023, 11, 1)


def drawdown_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drawdowns whose credit application is missing or inconsistent with them."""
    tables = ParquetTables(spark, data_dir)
    return payouts.drawdown_integrity(tables["drawdown"], tables["credit_application"])


def duplicate_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payouts: the same amount on the same credit line within a minute."""
    return payouts.find_duplicate_payouts(ParquetTables(spark, data_dir)["drawdown"])


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credit lines drawn beyond their approved amount, with the first breaching drawdown."""
    tables = ParquetTables(spark, data_dir)
    return payouts.find_limit_breaches(tables["credit_application"], tables["drawdown"])


def process_record_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications whose process log is inconsistent with their decision or payouts."""
    tables = ParquetTables(spark, data_dir)
    return process_records.process_record_findings(
        tables["process_event"], tables["credit_application"], tables["drawdown"]
    )
