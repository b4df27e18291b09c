"""Working off breaks: their likely causes, entries that lost their id, and one-sided postings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import (
    all_present,
    differs,
    first_matching_name,
    holds,
)
from creditloom.functions.dates import day_of
from creditloom.functions.numbers import money_sum
from creditloom.operators.calendar import (
    explode_count_movements,
    calendar_days_subquery,
    create_series_keys,
    roll_forward,
)
from creditloom.operators.joins import lookup_join
from creditloom.operators.matching import match_within
from creditloom.operators.rows import repeat_rows, union_sources
from creditloom.operators.sequences import look_back, total
from creditloom.runtime import materialize

MATCH_FIELDS = ["customer_id", "product", "biz_date", "amount"]
LEDGER_SIDES = ("LEFT", "RIGHT")
CENT = Decimal("0.01")


def classify_amount_difference(left: Column, right: Column) -> Column:
    """The likely cause of two unequal amounts, as far as they show it by themselves."""
    return first_matching_name(
        {
            "MISSING_AMOUNT": ~all_present(left, right),
            "ROUNDING": F.abs(right - left) <= CENT,
            "UNIT_ERROR": (right == left * 100) | (left == right * 100),
            "SIGN_ERROR": right == -left,
        },
        "UNEXPLAINED",
    )


def summarize_amount_break_causes(
    amount_breaks: DataFrame, by: Sequence[str]
) -> DataFrame:
    """The rows of `reconcile_amounts` per group and likely `cause`, which tells who must fix them.

    A break is a MISSING_AMOUNT, a ROUNDING of one cent, a UNIT_ERROR between cents and whole units,
    or a SIGN_ERROR. Others are OFFSETTING as far as the group has opposite differences of the same
    size, which no control total would show, and UNEXPLAINED beyond that.
    """
    difference = F.col("difference")
    pattern = classify_amount_difference(F.col("left_amount"), F.col("right_amount"))
    size = F.abs(difference).alias("size")
    sized = amount_breaks.groupBy(*by, pattern.alias("pattern"), size).agg(
        F.count("*").alias("found"),
        F.sum(F.when(difference > 0, 1).otherwise(-1)).alias("balance"),
    )
    is_unexplained = F.col("pattern") == "UNEXPLAINED"
    balance = F.col("balance")
    offsetting = F.when(is_unexplained, F.col("found") - F.abs(balance)).otherwise(0)

    def part(cause: Column, breaks: Column, net: Column) -> Column:
        return F.struct(
            cause.alias("cause"), breaks.alias("breaks"), net.alias("net_breaks")
        )

    parts = F.array(
        part(F.lit("OFFSETTING"), offsetting, F.lit(0)),
        part(F.col("pattern"), F.col("found") - offsetting, balance),
    )
    return (
        sized.select(*by, "size", F.inline(parts))
        .filter(F.col("breaks") > 0)
        .groupBy(*by, "cause")
        .agg(
            F.sum("breaks").alias("breaks"),
            money_sum(F.col("size") * F.col("net_breaks")).alias("net_difference"),
            money_sum(F.col("size") * F.col("breaks")).alias("gross_difference"),
        )
    )


def _postings(left: DataFrame, right: DataFrame) -> DataFrame:
    return union_sources(dict(zip(LEDGER_SIDES, (left, right))), "side")


def _is_one_sided() -> Column:
    """Aggregate: all the postings are from the same ledger."""
    is_left = F.col("side") == "LEFT"
    return (F.min(is_left) == F.max(is_left)).alias("is_one_sided")


def _get_unmatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """The matchable rows whose id is null or absent from the other ledger, copies counted."""
    entry = [*MATCH_FIELDS, "side", "posted_at", "application_id"]
    postings = _postings(left, right)
    one_sided = (
        postings.groupBy("application_id").agg(_is_one_sided()).filter("is_one_sided")
    )
    # Once stored, these few ids have a known size, and usually spare the ledgers a second shuffle.
    one_sided = materialize(one_sided, "one-sided")
    return (
        lookup_join(
            postings.filter(all_present(*MATCH_FIELDS)), one_sided, ["application_id"]
        )
        .filter(F.col("application_id").isNull() | F.col("is_one_sided"))
        .groupBy(*entry)
        .agg(F.count("*").alias("copies"))
        .withColumn("lacks_id", F.col("application_id").isNull())
    )


def match_leftover_entries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair the rows that found no partner by id, one to one, on customer, product, day and amount.

    Within such a group each side is numbered in posting order and equal numbers pair up, so no
    row is used twice. A pair is `ambiguous` if its group offered a choice.
    """
    leftovers = materialize(_get_unmatched_rows(left, right), "leftovers")
    two_sided = (
        leftovers.groupBy(*MATCH_FIELDS)
        .agg(_is_one_sided(), (F.sum("copies") > 2).alias("ambiguous"))
        .filter(~F.col("is_one_sided"))
    )
    order = ["posted_at", "lacks_id", "application_id"]
    candidates = lookup_join(
        leftovers, two_sided, MATCH_FIELDS, spread_by=order, how="inner"
    )
    candidates = materialize(candidates, "candidates")
    in_turn = look_back(
        candidates, [*MATCH_FIELDS, "side"], order, {"earlier": total("copies")}
    )
    pair_no = (F.coalesce("earlier", F.lit(0)) + F.col("copy_no")).cast("int")
    return (
        repeat_rows(in_turn, "copies")
        .groupBy(*MATCH_FIELDS, pair_no.alias("pair_no"))
        .agg(
            F.max(F.when(F.col("side") == "LEFT", F.col("application_id"))).alias(
                "left_id"
            ),
            F.max(F.when(F.col("side") == "RIGHT", F.col("application_id"))).alias(
                "right_id"
            ),
            F.max("ambiguous").alias("ambiguous"),
            _is_one_sided(),
        )
        .filter(~F.col("is_one_sided"))
        .drop("is_one_sided")
    )


def match_within_tolerance(
    left: DataFrame, right: DataFrame, days: int = 1, amount: Decimal = CENT
) -> DataFrame:
    """Pair each customer's leftovers of a product that are at most `days` and `amount` apart.

    As many pairs as possible are made, and of those ways the one with the least total of days and
    cents apart. Every leftover is returned, with its `entry_no` on its `side` and the columns of
    `match_within`.
    """
    group = ["customer_id", "product"]
    order = ["biz_date", "amount", "lacks_id", "application_id", "posted_at"]
    leftovers = materialize(_get_unmatched_rows(left, right), "leftovers")
    in_turn = look_back(
        leftovers, [*group, "side"], order, {"earlier": total("copies")}
    )
    entries = repeat_rows(in_turn, "copies").select(
        *group,
        "side",
        (F.coalesce("earlier", F.lit(0)) + F.col("copy_no")).alias("entry_no"),
        *("application_id", "biz_date", "amount"),
        F.unix_date("biz_date").alias("day"),
        (F.col("amount") * 100).cast("bigint").alias("cents"),
    )
    tolerances = {"day": days, "cents": math.floor(amount / CENT)}
    return match_within(materialize(entries, "entries"), group, tolerances).drop(
        *tolerances
    )


def find_open_items(left: DataFrame, right: DataFrame) -> DataFrame:
    """The ids first posted on different days in the two ledgers, or in only one.

    An item is `waiting_for` the later ledger from `opened_on` until `cleared_on`, if ever.
    """
    first_days = [
        F.min(F.when(F.col("side") == side, day_of("posted_at"))).alias(side)
        for side in LEDGER_SIDES
    ]
    opened_on = F.least(*LEDGER_SIDES)
    return (
        _postings(left, right)
        .filter(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(*first_days)
        .filter(differs(*LEDGER_SIDES))
        .select(
            "application_id",
            F.when(opened_on == F.col("LEFT"), "RIGHT")
            .otherwise("LEFT")
            .alias("waiting_for"),
            opened_on.alias("opened_on"),
            F.when(all_present(*LEDGER_SIDES), F.greatest(*LEDGER_SIDES)).alias(
                "cleared_on"
            ),
        )
    )


def open_items_daily(
    left: DataFrame, right: DataFrame, overdue_days: int = 3
) -> DataFrame:
    """Per calendar day and awaited ledger: items opened, cleared, still open, and overdue.

    An item that clears within `overdue_days` was only a timing gap.
    """
    due_on = F.date_add("opened_on", overdue_days)
    cleared_on = F.col("cleared_on")
    gets_overdue = ~holds(cleared_on <= due_on)
    moves = explode_count_movements(
        {
            "opened": F.col("opened_on"),
            "cleared": cleared_on,
            "fell_due": F.when(gets_overdue, due_on),
            "cleared_late": F.when(gets_overdue, cleared_on),
        }
    )
    return roll_forward(
        find_open_items(left, right).select("waiting_for", moves),
        create_series_keys(left.sparkSession, "waiting_for", LEDGER_SIDES),
        calendar_days_subquery(_postings(left, right), day_of("posted_at")),
        {
            "still_open": F.col("opened") - F.col("cleared"),
            "overdue": F.col("fell_due") - F.col("cleared_late"),
        },
    ).drop("fell_due", "cleared_late")
