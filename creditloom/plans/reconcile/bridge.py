"""Break down the difference between the ledgers' control totals by cause, exact to the cent.

Control totals show which dates do not reconcile, and breaks show which ids differ. The bridge shows
how those breaks add up to the control total difference. Differences are right minus left.

An id's current posting in a ledger is its latest. Its other postings are REPEATED if they have the
same date, product and amount, and SUPERSEDED otherwise. If the two current postings differ, the
left one is reclassified to the right one's date or product (OTHER_DAY or OTHER_PRODUCT), and any
residual is labeled by `classify_amount_difference`. Postings with a null id, and current postings
with no counterpart, net out as LOST_ID when they pair with such a posting in the other ledger on
customer, product, date and amount. The rest are LEFT_ONLY or RIGHT_ONLY.

The ledgers are shuffled once, as one partial aggregate per id and task. Only mismatched ids are
processed further, and pairs are counted rather than joined, so skew by id or customer is tolerated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import all_present, differs
from creditloom.functions.numbers import money_sum, coalesce_money
from creditloom.operators.joins import lookup_join
from creditloom.operators.key_ranges import build_pruning_predicate
from creditloom.operators.reconcile import SIDES, reconcile_totals
from creditloom.operators.rows import union_by_name, union_sources
from creditloom.plans.reconcile.breaks import MATCH_FIELDS, classify_amount_difference
from creditloom.plans.reconcile.report import CONTROL_GROUP, LEDGER_KEY, LEDGER_TABLES
from creditloom.runtime import materialize
from creditloom.scope import Span
from creditloom.sources.bundle import write_snapshots
from creditloom.sources.tables import Tables

_CONTROL_COLUMNS = [*CONTROL_GROUP, "amount"]


class UnexplainedDifferenceError(RuntimeError):
    """The bridge does not sum to a control total difference because a ledger changed mid-run."""


def total_bridge(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute `items`, `row_difference` and `amount_difference` per date, product and `cause`.

    The lines for each date and product sum to its differences in `reconcile_totals`. An item is a
    posting, or a pair for LOST_ID and amount mismatches. Ties on posting time are broken by the
    greatest date, product, amount and customer, with nulls lowest. Statuses are not compared.
    """
    columns = [*LEDGER_KEY, "posted_at", *MATCH_FIELDS]
    ledgers = {
        side: ledger.select(*columns) for side, ledger in zip(SIDES, (left, right))
    }
    postings = union_sources(ledgers, "side")
    mismatched_ids = materialize(_find_mismatched_ids(postings), "disputed-ids")
    lines = [
        _build_repost_lines(postings, mismatched_ids),
        _build_mismatch_lines(mismatched_ids),
        _build_unmatched_lines(postings, mismatched_ids),
    ]
    return (
        union_by_name(lines)
        .groupBy(*CONTROL_GROUP, "cause")
        .agg(F.sum("items").alias("items"), *_difference_aggregates())
        .filter(F.col("items") > 0)
    )


def find_unexplained_differences(bridge: DataFrame, totals: DataFrame) -> DataFrame:
    """Return nonzero residuals per date and product after subtracting `bridge` from `totals`."""
    negated = {name: -F.col(name) for name in ("row_difference", "amount_difference")}
    residuals = union_by_name([totals, bridge.withColumns(negated)]).groupBy(
        *CONTROL_GROUP
    )
    return residuals.agg(*_difference_aggregates()).filter(
        "row_difference != 0 OR amount_difference != 0"
    )


def run_total_bridge(
    tables: Tables, out: str, cut_off: datetime | None = None
) -> dict[str, DataFrame]:
    """Write the control `totals` and their `bridge` for postings before `cut_off`.

    The two are computed independently and written only if they agree. Each cut-off has its own
    output directory. The ledgers are scanned several times, so pass materialized extracts.
    """
    span = Span(end=cut_off)
    ledgers = [span.select(tables[name], "posted_at") for name in LEDGER_TABLES]
    bridge = materialize(total_bridge(*ledgers), "bridge")
    totals = reconcile_totals(
        *[ledger.select(*_CONTROL_COLUMNS) for ledger in ledgers], CONTROL_GROUP
    )
    totals = materialize(totals, "control-totals")
    residual = find_unexplained_differences(bridge, totals).first()
    if residual:
        raise UnexplainedDifferenceError(
            f"the bridge does not reach the control total: {residual}"
        )
    return write_snapshots({"totals": totals, "bridge": bridge}, f"{out}/{span.name}")


def _find_mismatched_ids(postings: DataFrame) -> DataFrame:
    """Return ids that are reposted or differ between ledgers, with each side's current posting."""
    posting = F.struct(
        "posted_at", F.struct(*_CONTROL_COLUMNS).alias("stated"), "customer_id"
    )
    current_postings = [
        F.max(F.when(F.col("side") == side, posting)).alias(side) for side in SIDES
    ]
    ledger_count = sum(F.col(side).isNotNull().cast("int") for side in SIDES)
    return (
        postings.filter(all_present(*LEDGER_KEY))
        .groupBy(*LEDGER_KEY)
        .agg(*current_postings, F.count("*").alias("postings"))
        .withColumn("is_reposted", F.col("postings") > ledger_count)
        .filter(F.col("is_reposted") | differs("left.stated", "right.stated"))
    )


def _build_repost_lines(postings: DataFrame, mismatched_ids: DataFrame) -> DataFrame:
    """Build a line for every posting of a reposted id, plus a reversal of each current posting."""
    reposted_ids = materialize(mismatched_ids.filter("is_reposted"), "reposted-ids")
    pruned = postings.filter(
        build_pruning_predicate(postings, reposted_ids.select(*LEDGER_KEY))
    )
    reposted_rows = lookup_join(
        pruned.filter(all_present(*LEDGER_KEY)), reposted_ids, LEDGER_KEY, how="inner"
    )
    is_right = F.col("side") == "right"
    control_values = F.struct(*_CONTROL_COLUMNS)
    current_values = F.when(is_right, F.col("right.stated")).otherwise(
        F.col("left.stated")
    )
    cause = F.when(differs(control_values, current_values), "SUPERSEDED").otherwise(
        "REPEATED"
    )
    reversal_lines = [
        F.when(
            F.col(side).isNotNull(),
            _build_bridge_line(F.col(side).stated, "REPEATED", sign, items=-1),
        )
        for side, sign in zip(SIDES, (1, -1))
    ]
    posting_line = _build_bridge_line(
        control_values, cause, F.when(is_right, 1).otherwise(-1)
    )
    return union_by_name(
        [
            _explode_bridge_lines(reposted_rows, posting_line),
            _explode_bridge_lines(reposted_ids, *reversal_lines),
        ]
    )


def _build_mismatch_lines(mismatched_ids: DataFrame) -> DataFrame:
    """Build lines for the differences between each id's current left and right postings."""
    left = F.col("left.stated")
    right = F.col("right.stated")
    date_differs = differs(left.biz_date, right.biz_date)
    group_differs = date_differs | differs(left.product, right.product)
    cause = F.when(date_differs, "OTHER_DAY").otherwise("OTHER_PRODUCT")
    difference = coalesce_money(right.amount) - coalesce_money(left.amount)
    adjustment_line = _build_bridge_line(
        right,
        classify_amount_difference(left.amount, right.amount),
        0,
        amount=difference,
    )
    return _explode_bridge_lines(
        mismatched_ids.filter(all_present(*SIDES)),
        F.when(group_differs, _build_bridge_line(left, cause, -1)),
        F.when(group_differs, _build_bridge_line(right, cause, 1, amount=left.amount)),
        F.when(differs(left.amount, right.amount), adjustment_line),
    )


def _build_unmatched_lines(postings: DataFrame, mismatched_ids: DataFrame) -> DataFrame:
    """Build lines for postings whose id is null or missing from the other ledger."""
    posting = F.coalesce(*SIDES)
    one_sided = mismatched_ids.filter(~all_present(*SIDES)).select(
        F.when(F.col("left").isNull(), "right").otherwise("left").alias("side"),
        posting.customer_id.alias("customer_id"),
        *[posting.stated[name].alias(name) for name in _CONTROL_COLUMNS],
    )
    side_counts = (
        union_by_name([one_sided, postings.filter(~all_present(*LEDGER_KEY))])
        .groupBy(*MATCH_FIELDS)
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in SIDES])
    )
    control_values = F.struct(*_CONTROL_COLUMNS)
    pair_count = F.when(all_present(*MATCH_FIELDS), F.least(*SIDES))
    left_only_count, right_only_count = (
        F.col(side) - F.zeroifnull(pair_count) for side in SIDES
    )
    return _explode_bridge_lines(
        side_counts,
        _build_bridge_line(control_values, "LOST_ID", 0, items=pair_count),
        _build_bridge_line(
            control_values, "LEFT_ONLY", -left_only_count, items=left_only_count
        ),
        _build_bridge_line(
            control_values, "RIGHT_ONLY", right_only_count, items=right_only_count
        ),
    )


def _build_bridge_line(
    control_values: Column,
    cause: Column | str,
    rows: Column | int,
    items: Column | int = 1,
    amount: Column | None = None,
) -> Column:
    """Build a bridge line struct for the date and product in `control_values`.

    `amount` defaults to `rows` times the amount in `control_values`.
    """
    return F.struct(
        *[control_values[name].alias(name) for name in CONTROL_GROUP],
        F.lit(cause).alias("cause"),
        F.lit(items).cast("bigint").alias("items"),
        F.lit(rows).cast("bigint").alias("row_difference"),
        coalesce_money(
            control_values.amount * rows if amount is None else amount
        ).alias("amount_difference"),
    )


def _explode_bridge_lines(rows: DataFrame, *lines: Column) -> DataFrame:
    return rows.select(F.inline(F.array(*lines))).filter(F.col("items") != 0)


def _difference_aggregates() -> list[Column]:
    rows_col = "row_difference"
    amount_col = "amount_difference"
    return [F.sum(rows_col).alias(rows_col), money_sum(amount_col).alias(amount_col)]
