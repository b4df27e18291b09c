"""DuckDB reference queries for each streaming table's contents after all input is processed."""

from creditloom.plans.sql_fragments import (
    PRICE_CHANGES,
    RISK_TIER,
    TIERED_PROFILES,
    newest,
    total,
)

STAGE_COUNTS = """
SELECT date_trunc('hour', ts) AS hour_start, stage, count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (logged_at > ts + INTERVAL 1 HOUR) AS late_count
FROM process_event
WHERE ts IS NOT NULL
GROUP BY ALL"""

CASE_PROGRESS = """
SELECT case_id, min(ts) AS first_ts, last(stage ORDER BY ts, event_id) AS current_stage,
       max(ts) AS current_ts, bool_or(stage IN ('DISBURSE', 'CLOSE')) AS finished,
       NOT finished AND current_ts + INTERVAL 48 HOUR < max(max(ts)) OVER () AS overdue
FROM process_event
WHERE case_id IS NOT NULL AND ts IS NOT NULL
  AND stage IN ('APPLY', 'REVIEW', 'SIGN', 'DISBURSE', 'CLOSE')
GROUP BY case_id"""

LATEST_VERSIONS = f"""
SELECT application_id, row_version, load_id, customer_id, product, status, amount, biz_date,
       extracted_at
FROM {newest("raw_application", "application_id")}"""

PAYOUT_TOTALS = f"""
SELECT draw_date, product, {RISK_TIER} AS risk_tier, count(*) AS draws,
       {total("amount")} AS paid_amount, max(amount) AS largest_amount
FROM drawdown LEFT JOIN {TIERED_PROFILES} USING (customer_id)
WHERE status = 'SUCCESS'
GROUP BY ALL"""

CURRENT_PRICE_RAISES = f"""
SELECT customer_id, product, application_id, biz_date, annual_rate, previous_rate, change_bp
FROM {PRICE_CHANGES}
QUALIFY change_bp > 0 AND row_number() OVER (
    PARTITION BY customer_id, product ORDER BY biz_date DESC, application_id DESC) = 1"""

POSTING_OUTCOMES = """
SELECT coalesce(l.application_id, r.application_id) AS application_id,
       l.posted_at AS left_posted_at, r.posted_at AS right_posted_at,
       l.amount AS left_amount, r.amount AS right_amount,
       CASE WHEN r.posted_at IS NULL THEN 'LEFT_ONLY' WHEN l.posted_at IS NULL THEN 'RIGHT_ONLY'
            WHEN l.amount IS DISTINCT FROM r.amount THEN 'AMOUNT_MISMATCH'
            ELSE 'MATCH' END AS outcome
FROM ledger_left l
FULL JOIN ledger_right r
       ON r.application_id = l.application_id
      AND r.posted_at BETWEEN l.posted_at - INTERVAL 24 HOUR AND l.posted_at + INTERVAL 24 HOUR
WHERE l.application_id IS NOT NULL OR r.application_id IS NOT NULL"""
