"""Unit tests for the text, number and date column expressions."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from creditloom.functions import dates, numbers, text
from tests.support import assert_rows, make_df, rows_of, settings


def evaluate_expression(spark, data_type, expression, values):
    """Evaluate the expression on a `value` column and map each input to its result, in input order."""
    input_df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    by_position = dict(list(rows_of(input_df.select("position", expression))))
    return {value: by_position[position] for position, value in enumerate(values)}


def test_clean_code_trims_only_outer_padding(spark):
    expected = {" \t　a b　 ": "A B", "　": None, "": None, "\nx": "\nX", None: None}
    assert (
        evaluate_expression(spark, "string", text.clean_code("value"), expected)
        == expected
    )


def test_display_width_counts_chinese_characters_as_two(spark):
    expected = {"授信ab": 6, "ＶＩＰ": 6, "𠮷": 2, "ｶ🙂\n": 3, "": 0, None: 0}
    assert (
        evaluate_expression(spark, "string", text.display_width("value"), expected)
        == expected
    )


def test_to_money_returns_exact_decimal_or_null(spark):
    # The malformed values are synthetic.
    malformed = [
        "n/a",
        "NaN",
        "1,200.00",
        "18%",
        "1e3",
        "1.",
        ".5",
        "１２",
        "5\n",
        "",
        None,
    ]
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "　+007\t": "7.00",
        "2600000000.01": "2600000000.01",
        "9999999999999999.994": "9999999999999999.99",
        "9999999999999999.995": None,
        **dict.fromkeys(malformed),
    }
    assert (
        evaluate_expression(spark, "string", numbers.to_money("value"), expected)
        == expected
    )


def test_format_percent_uses_decimal_rounding(spark):
    expected = {
        0.12345: "12.35%",
        0.00285: "0.29%",
        0.0: "0.00%",
        12.5: "1250.00%",
        None: None,
    }
    expected |= {-0.00004: "0.00%", -0.00005: "-0.01%"}
    assert (
        evaluate_expression(spark, "double", numbers.format_percent("value"), expected)
        == expected
    )


def test_safe_ratio_is_null_for_zero_or_null_denominator(spark):
    expected = {4: 0.25, 0: None, None: None}
    assert (
        evaluate_expression(
            spark, "int", numbers.safe_ratio(F.lit(1), "value"), expected
        )
        == expected
    )


def test_money_sum_of_nulls_is_zero(spark):
    amounts_df = make_df(spark, "amount decimal(18,2)", [(None,)])
    assert_rows(amounts_df.agg(numbers.money_sum("amount")), [("0.00",)])


def test_parse_date_accepts_only_valid_dates_in_exact_formats(spark):
    # The invalid dates are synthetic.
    malformed = [
        "20240230",
        "2024-2-3",
        "2024-02/29",
        "0000-01-01",
        "20240229\n",
        "2024",
    ]
    malformed += ["", None]
    expected = dict.fromkeys(["20240229", "2024-02-29", "2024/02/29"], "2024-02-29")
    expected |= dict.fromkeys(malformed)
    assert (
        evaluate_expression(spark, "string", dates.parse_date("value"), expected)
        == expected
    )


def test_parse_date_accepts_custom_format_masks(spark):
    expected = dict.fromkeys(["13:04 10.02.2024", "02/10/2024"], "2024-02-10")
    expected["13:04 10x02x2024"] = None
    parsed = dates.parse_date("value", ("HH24:MI DD.MM.YYYY", "MM/DD/YYYY"))
    assert evaluate_expression(spark, "string", parsed, expected) == expected


@pytest.mark.parametrize(
    "mask", ["YY-MM-DD", "YYYY-MON", "DDD", "HH:MI", "yyyy", "SSSS", "IYYY", ""]
)
def test_format_date_rejects_unknown_mask_tokens(spark, mask):
    with pytest.raises(ValueError, match="may hold only"):
        dates.format_date("value", mask)


def test_parse_date_rejects_mask_without_day(spark):
    with pytest.raises(ValueError, match="name a day"):
        dates.parse_date("value", ("YYYY-MM",))


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Shanghai"])
def test_timestamp_ntz_functions_ignore_session_time_zone(spark, zone):
    dst_gap_ts = "2024-03-10 02:30:59.999999"
    year_boundary_ts = "2024-12-30 00:00:00"
    timestamps_df = make_df(
        spark, "moment timestamp_ntz", [(dst_gap_ts,), (year_boundary_ts,)]
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = timestamps_df.select(
            dates.format_date("moment", "DD/MM/YYYY HH24:MI:SS"),
            dates.hour_of("moment"),
            dates.elapsed(
                "moment", dates.timestamp_ntz_literal(datetime(2024, 3, 10, 1))
            ),
        )
        assert_rows(
            result_df,
            [
                ("10/03/2024 02:30:59", "2024-03-10 02:00:00", -5460),
                ("30/12/2024 00:00:00", "2024-12-30 00:00:00", -(295 * 24 - 1) * 3600),
            ],
        )


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        dates.timestamp_ntz_literal(datetime(2024, 1, 1, tzinfo=UTC))
