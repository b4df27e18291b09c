"""Daily approval metrics, certified when every underlying record matches both ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.domain import is_approved
from creditloom.functions.columns import differs, holds, matching_condition_names
from creditloom.functions.numbers import money_sum, ratio
from creditloom.operators.reconcile import pair_up
from creditloom.plans.reconcile.report import LEDGER_KEY, with_shared_status
from creditloom.runtime import cached
from creditloom.scope import FULL_SCOPE, Scope
from creditloom.sources.bundle import Sheet, write_report_bundle
from creditloom.sources.tables import Tables


def check_applications_against_ledgers(
    applications: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Join each application to both ledgers and list the mismatched sides in `disagreeing`.

    A ledger matches if it has exactly one row for the application, with the same status and amount.
    Row-level comparison catches offsetting errors that a control total would hide.
    """
    compare_cols = [*LEDGER_KEY, "status", "amount"]
    ledgers = pair_up(
        left.select(*compare_cols),
        right.select(*compare_cols, "is_unmapped"),
        LEDGER_KEY,
    )

    def has_mismatch(side: str) -> Column:
        return (
            differs(f"{side}_rows", F.lit(1))
            | differs(f"{side}_status", "status")
            | differs(f"{side}_amount", "amount")
        )

    mismatch_conditions = {
        "LEFT": has_mismatch("left"),
        "RIGHT": has_mismatch("right") | holds("right_is_unmapped"),
    }
    return (
        applications.select("biz_date", "product", *compare_cols)
        .join(ledgers.drop("left_total", "right_total"), LEDGER_KEY, "left")
        .withColumn("disagreeing", matching_condition_names(mismatch_conditions))
    )


def certified_figures(check_results: DataFrame) -> DataFrame:
    """Compute approval metrics per date and product, `certified` only if all applications match."""
    is_confirmed = F.size("disagreeing") == 0
    return (
        check_results.groupBy("biz_date", "product")
        .agg(
            F.count("*").alias("applications"),
            F.count_if(is_confirmed).alias("confirmed"),
            F.count_if(is_approved()).alias("approved"),
            money_sum("amount", is_approved()).alias("approved_amount"),
            money_sum("amount", is_approved() & is_confirmed).alias("confirmed_amount"),
        )
        .select(
            "*",
            ratio("approval_rate", "approved", "applications"),
            (F.col("confirmed") == F.col("applications")).alias("certified"),
        )
    )


def run_certified_report(
    tables: Tables, out: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Write `certified_figures` and the `unconfirmed` applications, and return the metrics."""
    applications = scope.select(tables["credit_application"], "biz_date")
    pruning_predicate = scope.may_join(applications, "application_id")
    left, right = (
        ledger.filter(pruning_predicate) for ledger in with_shared_status(tables)
    )
    with cached(
        check_applications_against_ledgers(applications, left, right)
    ) as check_results:
        daily_metrics = certified_figures(check_results)
        metrics_sheet = Sheet(
            "certified_figures", daily_metrics, "biz_date", "approved_amount"
        )
        unconfirmed = check_results.filter(F.size("disagreeing") > 0)
        unconfirmed_sheet = Sheet(
            "unconfirmed", unconfirmed, "biz_date", "amount", is_detail=True
        )
        write_report_bundle([metrics_sheet, unconfirmed_sheet], out, scope)
    return metrics_sheet.table(out).read(scope)
