"""DuckDB SQL equivalents of the table maintenance queries."""

from creditloom.plans.sql_fragments import (
    APPROVAL_COUNTS,
    CLEAN_APPLICATIONS,
    CLEAN_DRAWDOWNS,
    IS_VALID_APPLICATION,
    date_spine,
    newest,
    total,
    trim_to_null,
)

UPSERTED_APPLICATIONS = f"""
WITH usable AS (SELECT * FROM {CLEAN_APPLICATIONS} WHERE {IS_VALID_APPLICATION}),
applied AS (
    SELECT w.*, if(c.row_version IS NULL, 'INSERTED', 'UPDATED') AS action
    FROM {newest("usable", "application_id")} w
    LEFT JOIN credit_application c USING (application_id)
    WHERE c.row_version IS NULL OR w.row_version > c.row_version)
SELECT application_id, row_version, customer_id, product, biz_date, status, amount, action
FROM applied
UNION ALL
SELECT application_id, row_version, customer_id, product, biz_date, status, amount, 'KEPT'
FROM credit_application ANTI JOIN applied USING (application_id)"""

MERGED_DRAWDOWNS = f"""
WITH applied AS (
    SELECT w.*
    FROM {newest(CLEAN_DRAWDOWNS, "drawdown_id")} w LEFT JOIN drawdown d USING (drawdown_id)
    WHERE d.row_version IS NULL OR w.row_version > d.row_version)
SELECT drawdown_id, row_version, application_id, draw_date, status, amount, true AS from_pull
FROM applied WHERE deleted IS NOT TRUE
UNION ALL
SELECT drawdown_id, row_version, application_id, draw_date, status, amount, false
FROM drawdown ANTI JOIN applied USING (drawdown_id)"""

STATUS_PERIODS = f"""
WITH versions AS (
    SELECT application_id, row_version, extracted_at, upper({trim_to_null("status")}) AS status
    FROM {newest("raw_application", "application_id, row_version")}),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY row_version)
              - row_number() OVER (PARTITION BY application_id, status ORDER BY row_version)
              AS island
    FROM versions),
runs AS (
    SELECT application_id, status, min(row_version) AS from_version, count(*) AS versions,
           min(extracted_at) AS first_seen
    FROM islands GROUP BY application_id, status, island)
SELECT application_id, from_version,
       lead(from_version) OVER (PARTITION BY application_id ORDER BY from_version) AS until_version,
       status, versions, first_seen, until_version IS NULL AS is_current
FROM runs"""

STATUS_SNAPSHOT_DAILY = f"""
WITH days AS {date_spine("extracted_at::DATE", "raw_application")},
pulled_by AS (SELECT * FROM days JOIN {CLEAN_APPLICATIONS} ON extracted_at::DATE <= report_date),
known AS (
    SELECT report_date, application_id, status
    FROM {newest("pulled_by", "report_date, application_id")}),
known_before AS (SELECT * REPLACE (report_date + 1 AS report_date) FROM known),
facts AS (
    SELECT *, 'entered' AS kind FROM (FROM known EXCEPT FROM known_before)
    UNION ALL SELECT *, 'exited' FROM (FROM known_before EXCEPT FROM known)
    UNION ALL SELECT *, 'held' FROM known
    UNION ALL SELECT report_date, NULL, status, NULL
              FROM days, (SELECT DISTINCT status FROM {CLEAN_APPLICATIONS}))
SELECT report_date, status, count(*) FILTER (kind = 'entered') AS entered,
       count(*) FILTER (kind = 'exited') AS exited, count(*) FILTER (kind = 'held') AS applications
FROM facts SEMI JOIN days USING (report_date)
GROUP BY ALL"""

DAILY_FIGURES = f"""
WITH credit AS (
    SELECT biz_date AS report_date, product, {APPROVAL_COUNTS}
    FROM credit_application GROUP BY ALL),
draws AS (
    SELECT draw_date AS report_date, product, count(*) FILTER (status = 'SUCCESS') AS payouts,
           {total("amount", "status = 'SUCCESS'")} AS paid_amount
    FROM drawdown GROUP BY ALL)
SELECT report_date, product, coalesce(applications, 0) AS applications,
       coalesce(approved, 0) AS approved, coalesce(approved_amount, 0) AS approved_amount,
       coalesce(payouts, 0) AS payouts, coalesce(paid_amount, 0) AS paid_amount
FROM credit FULL JOIN draws USING (report_date, product)"""

PAYOUT_CORRECTIONS = f"""
SELECT draw_date, product, count(*) FILTER (in_time) AS published_draws,
       {total("amount", "in_time")} AS published_amount,
       count(*) AS restated_draws, {total("amount")} AS restated_amount,
       (restated_amount - published_amount)::DECIMAL(28,2) AS correction,
       max(booked_at) AS last_booked_at
FROM (SELECT *, booked_at < draw_date + INTERVAL 30 HOUR AS in_time FROM drawdown)
WHERE status = 'SUCCESS'
GROUP BY draw_date, product
HAVING NOT bool_and(in_time)"""
