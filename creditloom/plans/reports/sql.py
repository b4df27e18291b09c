"""DuckDB SQL equivalents of the published reports."""

from creditloom.plans.sql_fragments import (
    APPROVAL_COUNTS,
    APPROVED_AMOUNT,
    CLEAN_APPLICATIONS,
    CLEAN_DRAWDOWNS,
    CONFORMED_LEGACY,
    DRAW_COUNTS,
    IS_VALID_APPLICATION,
    OVERALL_RATES,
    month,
    newest,
    safe_divide,
    total,
)

NIGHTLY_CONVERSION = f"""
WITH paid_out AS (
    SELECT application_id, count(*) AS payouts, sum(amount) AS paid
    FROM {newest(CLEAN_DRAWDOWNS, "drawdown_id")}
    WHERE status = 'SUCCESS' AND amount > 0 AND draw_date IS NOT NULL AND deleted IS NOT TRUE
    GROUP BY application_id)
SELECT biz_date, product, {APPROVAL_COUNTS}, {DRAW_COUNTS}
FROM {newest(CLEAN_APPLICATIONS, "application_id")} LEFT JOIN paid_out USING (application_id)
WHERE {IS_VALID_APPLICATION}
GROUP BY biz_date, product"""

SAME_DAY_CONVERSION = f"""
WITH paid_out AS (
    SELECT application_id, count(*) AS payouts, sum(d.amount) AS paid
    FROM drawdown d JOIN credit_application USING (application_id)
    WHERE d.status = 'SUCCESS' AND draw_date <= biz_date
    GROUP BY application_id),
checked AS (
    SELECT * REPLACE (if({IS_VALID_APPLICATION}, status, NULL) AS status) FROM credit_application)
SELECT biz_date, product, count(*) - count(status) AS quarantined, count(status) AS applications,
       count(*) FILTER (status = 'APPROVED') AS approved, {APPROVED_AMOUNT} AS approved_amount,
       {DRAW_COUNTS}, {OVERALL_RATES}
FROM checked LEFT JOIN paid_out USING (application_id)
GROUP BY biz_date, product"""

_DATED_RECORDS = """(
    SELECT 'credit' AS kind, biz_date AS report_date, product, status, amount
    FROM credit_application
    UNION ALL
    SELECT 'drawdown', draw_date, product, status, amount FROM drawdown)"""

DETAIL_MANIFEST = f"""
SELECT report_date, sheet, sheet_no,
       count(*) FILTER (kind = its_kind AND status = its_status) AS row_count,
       {total("amount", "kind = its_kind AND status = its_status")} AS amount
FROM {_DATED_RECORDS},
     (VALUES ('approvals', 1, 'credit', 'APPROVED'), ('rejections', 2, 'credit', 'REJECTED'),
             ('payouts', 3, 'drawdown', 'SUCCESS')) sheets(sheet, sheet_no, its_kind, its_status)
GROUP BY report_date, sheet, sheet_no"""

WORKBOOK_LINES = f"""
SELECT product, month_start, kind AS sheet,
       (1 + row_number() OVER (PARTITION BY product, month_start, kind ORDER BY report_date))::INT
           AS row_no,
       report_date, count(*) AS records, count(*) FILTER (has_passed) AS passed,
       {total("amount", "has_passed")} AS amount, {safe_divide("passed", "records")} AS pass_rate
FROM (SELECT *, {month("report_date")} AS month_start,
             status = if(kind = 'credit', 'APPROVED', 'SUCCESS') AS has_passed
      FROM {_DATED_RECORDS})
GROUP BY product, month_start, kind, report_date"""

_WIDE_CHAR_PATTERN = (
    r"[\x{2E80}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF01}-\x{FF60}\x{20000}-\x{3FFFF}]"
)

COLUMN_WIDTHS = f"""
WITH cells AS (
    SELECT biz_date,
           unnest(['application_id', 'status', 'amount', 'annual_rate', 'channel', 'reject_reason',
                   'remark']) AS column_name,
           unnest([application_id::TEXT, status, amount::TEXT, annual_rate::TEXT, channel,
                   reject_reason, remark]) AS shown
    FROM credit_application)
SELECT biz_date, column_name,
       greatest(length(column_name), max(length(regexp_replace(shown, '{_WIDE_CHAR_PATTERN}', '..', 'g'))))::INT
           AS widest,
       least(widest + 2, 60) AS width
FROM cells
GROUP BY biz_date, column_name"""

CHANNEL_SHEET = f"""
WITH lines AS (
    SELECT biz_date, product, channel, count(*) AS applications,
           {APPROVED_AMOUNT} AS approved_amount,
           CASE grouping(product, channel)
                WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'SUBTOTAL' ELSE 'TOTAL' END AS line_kind
    FROM credit_application GROUP BY biz_date, ROLLUP (product, channel))
SELECT biz_date,
       row_number() OVER (
           PARTITION BY biz_date
           ORDER BY product NULLS LAST, line_kind, approved_amount DESC, channel NULLS LAST
       )::INT AS row_no,
       line_kind, product, channel, applications, approved_amount
FROM lines"""

DATE_TEXTS = """
SELECT application_id, strftime(applied_at, '%Y-%m-%d %H:%M:%S') AS applied_text,
       strftime(updated_at, '%d/%m/%Y %H:%M') AS updated_text,
       strftime(biz_date, '%Y%m%d') AS day_text, strftime(biz_date, '%Y-%m') AS month_text
FROM credit_application"""


def _format_percent(fraction: str) -> str:
    return f"round(({fraction})::DECIMAL(28,10) * 100, 2)::TEXT || '%'"


PERCENT_TEXTS = f"""
SELECT biz_date, product, channel, count(*) AS applications,
       {_format_percent("count(*) FILTER (status = 'APPROVED') / count(*)")} AS approval_text,
       {_format_percent("max(annual_rate) FILTER (status = 'APPROVED')")} AS top_rate_text
FROM credit_application
GROUP BY ALL"""

_IS_VALID_APPROVAL = "is_valid AND status = 'APPROVED'"

CONVERSION_WITH_LEGACY = f"""
WITH merged AS (
    SELECT application_id, customer_id, product, biz_date, status, amount, false AS is_legacy
    FROM credit_application
    UNION ALL
    SELECT application_id, customer_id, product, biz_date, status, amount, true
    FROM {CONFORMED_LEGACY} ANTI JOIN credit_application USING (application_id)),
linked AS (
    SELECT *, coalesce({IS_VALID_APPLICATION}, false) AS is_valid
    FROM merged a,
         (SELECT count(*) AS payouts, sum(d.amount) AS paid FROM drawdown d
          WHERE d.application_id = a.application_id AND d.status = 'SUCCESS'
                AND d.draw_date <= a.biz_date))
SELECT biz_date, product, count(*) FILTER (NOT is_valid) AS quarantined,
       count(*) FILTER (is_valid) AS applications,
       count(*) FILTER (is_valid AND is_legacy) AS from_legacy,
       count(*) FILTER ({_IS_VALID_APPROVAL}) AS approved,
       {total("amount", _IS_VALID_APPROVAL)} AS approved_amount,
       count(*) FILTER ({_IS_VALID_APPROVAL} AND payouts > 0) AS drawn,
       {total("paid", _IS_VALID_APPROVAL)} AS drawn_amount,
       {safe_divide("approved", "applications")} AS approval_rate,
       {safe_divide("drawn", "approved")} AS draw_rate
FROM linked GROUP BY biz_date, product"""
