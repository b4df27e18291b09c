"""DuckDB SQL fragments shared by the plan packages' `sql` modules."""

from __future__ import annotations


def total(amount: str, condition: str = "true") -> str:
    """Return SQL for an exact decimal sum that defaults to 0 on empty input."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,2)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for an unrounded ratio that is null when the denominator is zero."""
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def trim_to_null(expr: str) -> str:
    """Return SQL that trims a string and converts blank values to null."""
    return f"nullif(trim({expr}, ' ' || chr(9) || chr(12288)), '')"


def parse_decimal(expr: str, data_type: str = "DECIMAL(18,2)") -> str:
    """Return SQL that trims and parses a string in plain decimal notation, or null if invalid."""
    is_numeric = f"regexp_full_match({trim_to_null(expr)}, '[+-]?[0-9]+([.][0-9]+)?')"
    return (
        f"CASE WHEN {is_numeric} THEN try_cast({trim_to_null(expr)} AS {data_type}) END"
    )


def day(expr: str) -> str:
    """Return SQL that trims and parses a date in one of three formats, or null if invalid."""
    pattern = "[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}"
    matches_format = f"regexp_full_match({trim_to_null(expr)}, '{pattern}') AND {trim_to_null(expr)} NOT LIKE '0000%'"
    digits = f"regexp_replace({trim_to_null(expr)}, '[-/]', '', 'g')"
    return f"CASE WHEN {matches_format} THEN try_strptime({digits}, '%Y%m%d')::DATE END"


def month(date_col: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date_col})::DATE"


def newest(table: str, key: str) -> str:
    """Return a subquery that selects the latest row per key by `row_version`, then `load_id`."""
    order_by = "ORDER BY row_version DESC, load_id DESC"
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} {order_by}) = 1)"


def date_spine(date_expr: str, source: str) -> str:
    """Return a subquery with every `report_date` from the source's earliest to latest date."""
    dates = f"generate_series(min({date_expr}), max({date_expr}), INTERVAL 1 DAY)"
    return f"(SELECT unnest({dates})::DATE AS report_date FROM {source})"


def control_chart(daily_query: str, successes: str, trials: str) -> str:
    """Return a subquery that adds `baseline_rate`, `z_score` and `alert` to `daily_query`."""
    return f"""(
    WITH daily AS ({daily_query}),
    pooled AS (
        SELECT *, (SELECT {safe_divide(f"sum({successes})", f"sum({trials})")} FROM daily b
                   WHERE b.product = d.product AND d.biz_date - b.biz_date BETWEEN 1 AND 28)
                  AS baseline_rate
        FROM daily d)
    SELECT *,
           CASE WHEN baseline_rate NOT IN (0, 1) AND {trials} > 0 THEN
               ({successes} / {trials} - baseline_rate)
               / sqrt(baseline_rate * (1 - baseline_rate) / {trials}) END AS z_score,
           if(abs(z_score) > 3.09, if(z_score > 0, 'HIGH', 'LOW'), 'NONE') AS alert
    FROM pooled)"""


CLEAN_APPLICATIONS = f"""(
    SELECT * REPLACE (
        upper({trim_to_null("product")}) AS product,
        upper({trim_to_null("status")}) AS status,
        {parse_decimal("amount")} AS amount,
        {parse_decimal("annual_rate", "DECIMAL(9,6)")} AS annual_rate,
        {day("biz_date")} AS biz_date,
        {trim_to_null("remark")} AS remark)
    FROM raw_application)"""

CLEAN_DRAWDOWNS = f"""(
    SELECT * REPLACE (
        upper({trim_to_null("product")}) AS product,
        upper({trim_to_null("status")}) AS status,
        {parse_decimal("amount")} AS amount,
        {day("draw_date")} AS draw_date)
    FROM raw_drawdown)"""

IS_VALID_APPLICATION = "customer_id IS NOT NULL AND status IS NOT NULL AND amount > 0 AND biz_date IS NOT NULL"

CONFORMED_LEGACY = """(
    SELECT appl_no AS application_id, cust_no AS customer_id,
           nullif(trim(prod_cd, ' '), '') AS product, appl_dt::DATE AS biz_date,
           appl_dt AS applied_at, status,
           (amt_cents::DECIMAL(30,0) * 0.01)::DECIMAL(18,2) AS amount,
           (rate_pct::DECIMAL(18,4) * 0.01)::DECIMAL(9,6) AS annual_rate,
           nullif(memo, '') AS remark
    FROM legacy_application LEFT JOIN status_map ON stat_cd = status_code)"""

TIERED_PROFILES = """(
    SELECT *,
           (SELECT min(risk_tier) FROM tier_band WHERE lo <= risk_score AND risk_score < hi) AS band
    FROM customer_profile)"""

RISK_TIER = "coalesce(band, 'UNTIERED')"

PAYOUTS_PER_APPLICATION = """(
    SELECT application_id, count(*) AS payouts, sum(amount) AS paid, min(draw_date) AS first_paid_on
    FROM drawdown WHERE status = 'SUCCESS' GROUP BY application_id)"""

APPROVED_AMOUNT = total("amount", "status = 'APPROVED'")

APPROVAL_COUNTS = f"""
    count(*) AS applications,
    count(*) FILTER (status = 'APPROVED') AS approved,
    {APPROVED_AMOUNT} AS approved_amount"""

DRAW_COUNTS = f"""
    count(payouts) FILTER (status = 'APPROVED') AS drawn,
    {total("paid", "status = 'APPROVED'")} AS drawn_amount,
    {safe_divide("approved", "applications")} AS approval_rate,
    {safe_divide("drawn", "approved")} AS draw_rate"""

OVERALL_RATES = f"""
    {safe_divide("drawn", "applications")} AS overall_rate,
    {safe_divide("drawn_amount", "approved_amount")} AS utilisation"""

PRICE_CHANGES = """(
    SELECT *,
           lag(annual_rate) OVER (
               PARTITION BY customer_id, product ORDER BY biz_date, application_id
           ) AS previous_rate,
           ((annual_rate - previous_rate) * 10000)::DECIMAL(12,2) AS change_bp,
           CASE WHEN change_bp IS NULL THEN 'FIRST' WHEN change_bp > 0 THEN 'RAISED'
                WHEN change_bp < 0 THEN 'LOWERED' ELSE 'SAME' END AS price_label
    FROM credit_application
    WHERE status = 'APPROVED' AND customer_id IS NOT NULL AND annual_rate IS NOT NULL)"""
