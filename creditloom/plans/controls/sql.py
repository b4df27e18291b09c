"""DuckDB SQL equivalents of the control checks."""

from creditloom.plans.sql_fragments import CONFORMED_LEGACY

DRAWDOWN_FINDINGS = """
SELECT drawdown_id,
       unnest(CASE WHEN c.application_id IS NULL THEN ['NO_APPLICATION']
                   ELSE if(c.status = 'APPROVED', [], ['NOT_APPROVED'])
                        || if(d.draw_date < c.biz_date, ['BEFORE_APPLICATION'], [])
                        || if(d.customer_id <> c.customer_id, ['OTHER_CUSTOMER'], [])
                        || if(d.product <> c.product, ['OTHER_PRODUCT'], []) END) AS finding,
       d.application_id, d.draw_date, d.status, d.amount
FROM drawdown d LEFT JOIN credit_application c ON c.application_id = d.application_id"""

DUPLICATE_PAYOUTS = """
SELECT drawdown_id, previous_id, application_id, amount, requested_at,
       date_diff('microsecond', previous_at, requested_at) // 1000000 AS gap_seconds
FROM (SELECT *, lag(drawdown_id) OVER alike AS previous_id,
             lag(requested_at) OVER alike AS previous_at
      FROM drawdown
      WHERE status = 'SUCCESS' AND application_id IS NOT NULL AND amount IS NOT NULL
      WINDOW alike AS (PARTITION BY application_id, amount ORDER BY requested_at, drawdown_id))
WHERE requested_at <= previous_at + INTERVAL 60 SECOND"""

LIMIT_BREACHES = """
WITH running AS (
    SELECT application_id, c.amount AS approved_amount, drawdown_id AS first_breach_id,
           requested_at AS breached_at,
           sum(d.amount) OVER (PARTITION BY application_id ORDER BY requested_at, drawdown_id)
               ::DECIMAL(28,2) AS total_at_breach,
           sum(d.amount) OVER (PARTITION BY application_id)::DECIMAL(28,2) AS drawn_amount
    FROM credit_application c JOIN drawdown d USING (application_id)
    WHERE c.status = 'APPROVED' AND d.status = 'SUCCESS' AND d.amount IS NOT NULL)
SELECT * FROM running
WHERE total_at_breach > approved_amount
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY breached_at, first_breach_id) = 1"""

_DIFFERING = " || ".join(
    f"if(l.{name} IS DISTINCT FROM c.{name}, ['{name}'], [])"
    for name in ("customer_id", "product", "biz_date", "status", "amount")
)

MIGRATION_FINDINGS = f"""
WITH legacy AS (
    SELECT l.* REPLACE (trim(prod_cd, ' ') AS product)
    FROM {CONFORMED_LEGACY} l JOIN legacy_application ON appl_no = application_id)
SELECT application_id, 'DIFFERENT' AS finding, {_DIFFERING} AS differing,
       (c.amount::DECIMAL(19,2) - l.amount)::DECIMAL(19,2) AS amount_difference
FROM legacy l JOIN credit_application c USING (application_id)
WHERE len(differing) > 0
UNION ALL
SELECT application_id, 'NOT_COPIED', [], NULL
FROM legacy ANTI JOIN credit_application USING (application_id)
WHERE biz_date >= DATE '2023-11-01'"""

PROCESS_RECORD_FINDINGS = """
WITH log AS (SELECT DISTINCT case_id AS application_id, stage FROM process_event),
disbursed AS (SELECT application_id FROM log WHERE stage = 'DISBURSE'),
paid AS (SELECT application_id FROM drawdown WHERE status = 'SUCCESS'),
findings AS (
    SELECT application_id, 'NOT_LOGGED' AS finding
    FROM credit_application ANTI JOIN log USING (application_id)
    UNION
    SELECT application_id, 'UNKNOWN_APPLICATION'
    FROM log ANTI JOIN credit_application USING (application_id)
    UNION
    SELECT application_id, 'SIGNED_WITHOUT_APPROVAL'
    FROM log JOIN credit_application USING (application_id)
    WHERE stage = 'SIGN' AND status IS DISTINCT FROM 'APPROVED'
    UNION SELECT *, 'DISBURSED_WITHOUT_PAYOUT' FROM (FROM disbursed EXCEPT FROM paid)
    UNION SELECT *, 'PAID_WITHOUT_DISBURSE' FROM (FROM paid EXCEPT FROM disbursed))
SELECT * FROM findings WHERE application_id IS NOT NULL"""
