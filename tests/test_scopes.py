"""Tests for Scope, which restricts a run to the rows for selected days and products."""

import inspect
from datetime import date

import pytest

from creditloom.scope import Scope
from tests.support import make_df, physical_plan, rows_of

SCOPE = Scope([date(2024, 2, 29), date(2024, 3, 10), date(2024, 7, 1)], ["A"])
DAYS_SQL = "('2024-02-29', '2024-03-10')"


def test_join_key_range_filter_is_pushed_down(spark, awkward_folder):
    drawdowns_df = spark.read.parquet(f"{awkward_folder}/drawdown.parquet")
    keys_df = make_df(spark, "application_id bigint", [(5,), (7,)])
    filtered_df = drawdowns_df.filter(SCOPE.may_join(keys_df, "application_id"))
    assert set(rows_of(filtered_df, "application_id")) == {(5,), (6,), (7,)}
    assert "GreaterThanOrEqual(application_id,5)" in physical_plan(filtered_df)
    assert drawdowns_df.filter(
        SCOPE.may_join(keys_df.limit(0), "application_id")
    ).isEmpty()


def test_scope_equality_ignores_order_and_duplicates():
    first, second = date(2024, 3, 1), date(2024, 3, 2)
    assert Scope([second, first, first], ("B", "A")) == Scope.between(
        first, second, ["A", "B"]
    )


@pytest.mark.parametrize("arguments", [{"days": ["2024-03-01"]}, {"products": "AB"}])
def test_scope_rejects_string_as_date_or_product_list(arguments):
    with pytest.raises(TypeError):
        Scope(**arguments)
