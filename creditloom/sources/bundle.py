"""Publish a multi-sheet report as one table per sheet, plus a manifest of control totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import MONEY_TOTAL, money_sum
from creditloom.operators.rows import union_by_name
from creditloom.runtime import run_concurrently
from creditloom.scope import FULL_SCOPE, Scope
from creditloom.sources.daily_table import DailyTable
from creditloom.sources.versioned_table import VersionedTable
from creditloom.sources.workbook import Worksheet, export_workbooks


@dataclass(frozen=True)
class Sheet:
    """One sheet of a report, covering any number of dates. `day` names its date column.

    `amount` names the column summed in the manifest. Detail sheets grow with the input and are
    partitioned by day; all other sheets are partitioned by month.
    """

    name: str
    rows: DataFrame
    day: str
    amount: str | None = None
    is_detail: bool = False

    def table(self, folder: str) -> DailyTable:
        """Return the table that stores this sheet in the report directory."""
        path = f"{folder}/{self.name}"
        return DailyTable(
            self.rows.sparkSession, path, self.day, by_month=not self.is_detail
        )


def get_manifest_table(spark: SparkSession, folder: str) -> DailyTable:
    """Return the report's manifest table. A date is complete if and only if it is listed there."""
    return DailyTable(spark, f"{folder}/manifest", "report_date", by_month=True)


def write_report_bundle(
    sheets: Sequence[Sheet],
    folder: str,
    scope: Scope = FULL_SCOPE,
    report_dates: DataFrame | None = None,
) -> DataFrame:
    """Write the sheets for the dates in `scope` and return the manifest for those dates.

    The manifest has one row per date and sheet, including empty sheets, with the row count and
    total amount computed from the written tables. It covers dates found in any sheet or in the
    single-column `report_dates`. Manifest entries are deleted before the sheets are written and
    rewritten last, so an interrupted run never leaves the manifest inconsistent with its sheets.
    """
    spark = sheets[0].rows.sparkSession
    manifest = get_manifest_table(spark, folder)
    date_scope = Scope(scope.days)
    if manifest.exists():
        manifest.replace(manifest.read().limit(0), date_scope)
    run_concurrently(
        spark, *[partial(s.table(folder).replace, s.rows, scope) for s in sheets]
    )
    manifest.replace(
        _count_written_rows(sheets, folder, date_scope, report_dates), date_scope
    )
    return manifest.read(date_scope)


def _count_written_rows(
    sheets: Sequence[Sheet],
    folder: str,
    date_scope: Scope,
    report_dates: DataFrame | None,
) -> DataFrame:
    dfs, entries = [], []
    for sheet_no, sheet in enumerate(sheets, start=1):
        amount = F.col(sheet.amount) if sheet.amount else F.lit(None)
        dfs.append(
            sheet.table(folder)
            .read(date_scope)
            .select(F.col(sheet.day), F.lit(sheet_no), amount.cast(MONEY_TOTAL))
            .toDF("report_date", "sheet_no", "amount")
        )
        in_sheet = F.col("sheet_no") == sheet_no
        entries.append(
            F.struct(
                F.lit(sheet.name).alias("sheet"),
                F.lit(sheet_no).alias("sheet_no"),
                F.count_if(in_sheet).alias("row_count"),
                money_sum("amount", in_sheet).alias("amount"),
            )
        )
    if report_dates is not None:
        dfs.append(report_dates.toDF("report_date"))
    daily_df = (
        union_by_name(dfs)
        .groupBy("report_date")
        .agg(F.array(*entries).alias("entries"))
    )
    return daily_df.select("report_date", F.inline("entries"))


def export_daily_workbooks(
    spark: SparkSession,
    folder: str,
    sheet_sort_cols: Mapping[str, Sequence[str]],
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Export a published report as one Excel workbook per date and return the file names.

    `sheet_sort_cols` maps each sheet to include, in tab order, to its sort columns. Workbooks
    always include all products. Workbooks for dates outside `scope` are left unchanged.
    """
    worksheets, date_scope = [], Scope(scope.days)
    for name, sort_cols in sheet_sort_cols.items():
        table = DailyTable.open(spark, f"{folder}/{name}")
        df = table.read(date_scope).withColumnRenamed(table.day, "report_date")
        worksheets.append(Worksheet(name, df, sort_cols))
    in_scope = date_scope.covers("report_date")
    return export_workbooks(
        worksheets, ["report_date"], f"{folder}/workbooks", replacing=in_scope
    )


def write_snapshots(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Fully overwrite the named tables concurrently and return them read back from storage."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(VersionedTable(spark, f"{folder}/{name}").replace, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))
