"""DuckDB SQL equivalents of the core metric queries."""

from creditloom.plans.sql_fragments import (
    APPROVAL_COUNTS,
    APPROVED_AMOUNT,
    DRAW_COUNTS,
    OVERALL_RATES,
    PAYOUTS_PER_APPLICATION,
    RISK_TIER,
    TIERED_PROFILES,
    date_spine,
    control_chart,
    month,
    safe_divide,
    total,
)

CREDIT_SUMMARY = f"""
SELECT biz_date, product, count(*) AS applications, count(DISTINCT customer_id) AS applicants,
       count(*) FILTER (status = 'APPROVED') AS approved,
       count(*) FILTER (status = 'REJECTED') AS rejected,
       count(*) FILTER (status = 'PENDING') AS pending,
       applications - approved - rejected - pending AS other_status,
       {APPROVED_AMOUNT} AS approved_amount
FROM credit_application
GROUP BY biz_date, product"""

DRAWDOWN_SUMMARY = f"""
SELECT draw_date, product, count(*) AS requests, count(DISTINCT customer_id) AS borrowers,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'PROCESSING') AS processing,
       requests - succeeded - failed - processing AS other_status,
       {total("amount", "status = 'SUCCESS'")} AS paid_amount,
       {safe_divide("succeeded", "requests")} AS success_rate
FROM drawdown
GROUP BY draw_date, product"""

TOP_REJECT_REASONS = """
SELECT biz_date, product,
       row_number() OVER (day ORDER BY rejections DESC, reason)::INT AS rank_no,
       reason AS reject_reason, rejections, rejections / sum(rejections) OVER day AS share
FROM (SELECT biz_date, product, coalesce(reject_reason, 'UNKNOWN') AS reason, count(*) AS rejections
      FROM credit_application WHERE status = 'REJECTED' GROUP BY ALL)
WINDOW day AS (PARTITION BY biz_date, product)
QUALIFY rank_no <= 5"""

APPLICATION_DRAWDOWN_PAIRS = """
SELECT c.application_id, drawdown_id, c.status AS application_status,
       c.amount AS application_amount, d.status AS draw_status, d.amount AS draw_amount,
       CASE WHEN drawdown_id IS NULL THEN 'APPLICATION_ONLY'
            WHEN c.application_id IS NULL THEN 'DRAWDOWN_ONLY' ELSE 'BOTH' END AS pairing
FROM credit_application c
FULL JOIN drawdown d ON d.application_id = c.application_id AND d.status = 'SUCCESS'"""

LINKED_APPLICATIONS = f"""
SELECT application_id, status, amount, coalesce(payouts, 0) AS draws,
       coalesce(paid, 0)::DECIMAL(28,2) AS drawn_amount, first_paid_on AS first_draw_date,
       {safe_divide("drawn_amount", "amount")} AS utilisation
FROM credit_application LEFT JOIN {PAYOUTS_PER_APPLICATION} USING (application_id)"""

CONVERSION_RATES = f"""
SELECT biz_date, product, {APPROVAL_COUNTS}, {DRAW_COUNTS}, {OVERALL_RATES}
FROM credit_application LEFT JOIN {PAYOUTS_PER_APPLICATION} USING (application_id)
GROUP BY biz_date, product"""

CONVERSION_VINTAGE = f"""
WITH approvals AS (
    SELECT *, unnest([0, 1, 7, 14, 30, 60]) AS horizon_days,
           (SELECT max(biz_date) FROM credit_application) AS report_date
    FROM credit_application LEFT JOIN {PAYOUTS_PER_APPLICATION} USING (application_id)
    WHERE status = 'APPROVED')
SELECT date_trunc('week', biz_date)::DATE AS week_start, product, horizon_days,
       count(*) FILTER (biz_date + horizon_days <= report_date) AS matured,
       count(*) FILTER (biz_date + horizon_days BETWEEN first_paid_on AND report_date) AS drawn,
       {safe_divide("drawn", "matured")} AS draw_rate
FROM approvals
GROUP BY week_start, product, horizon_days"""

ASSET_SUMMARY = f"""
SELECT {month("draw_date")} AS month_start, product, {RISK_TIER} AS risk_tier, count(*) AS draws,
       {total("amount")} AS paid_amount,
       {total("amount", "settled IS NOT TRUE")} AS unsettled_amount,
       sum(amount::DECIMAL(28,2) * annual_rate)::DOUBLE
       / nullif(sum(amount) FILTER (annual_rate IS NOT NULL), 0)::DOUBLE AS weighted_rate
FROM drawdown LEFT JOIN {TIERED_PROFILES} USING (customer_id)
WHERE status = 'SUCCESS'
GROUP BY ALL"""

OUTSTANDING_BALANCE_DAILY = f"""
WITH loans AS (
    SELECT product, amount, draw_date,
           CASE WHEN settled IS NOT TRUE THEN DATE 'infinity'
                WHEN settled_on > draw_date THEN settled_on ELSE draw_date END AS left_on
    FROM drawdown WHERE status = 'SUCCESS' AND amount IS NOT NULL)
SELECT report_date, product,
       {total("amount", "draw_date = report_date")} AS paid_amount,
       {total("amount", "left_on = report_date")} AS settled_amount,
       count(*) FILTER (draw_date <= report_date AND report_date < left_on) AS open_draws,
       {total("amount", "draw_date <= report_date AND report_date < left_on")} AS balance
FROM {date_spine("draw_date", "loans")}, loans
GROUP BY ALL"""

DAILY_CHANGE = f"""
WITH daily AS (
    SELECT biz_date, product, channel, {APPROVED_AMOUNT} AS approved_amount
    FROM credit_application GROUP BY ALL)
SELECT d.*, (d.approved_amount - p.approved_amount)::DECIMAL(28,2) AS day_change,
       {safe_divide("day_change", "p.approved_amount")} AS change_rate,
       sum(d.approved_amount) OVER (
           PARTITION BY d.product, d.channel, {month("d.biz_date")} ORDER BY d.biz_date
       )::DECIMAL(28,2) AS month_to_date
FROM daily d
LEFT JOIN daily p ON p.biz_date = d.biz_date - 1 AND p.product = d.product
                 AND p.channel IS NOT DISTINCT FROM d.channel"""

APPROVAL_RATE_ALERTS = f"""
SELECT biz_date, product, applications, approved / applications AS approval_rate, baseline_rate,
       z_score, alert
FROM {control_chart(CREDIT_SUMMARY, "approved", "applications")}"""

APPROVAL_RATE_BRIDGE = f"""
WITH monthly AS (
    SELECT product, month_start, channel,
           count(*) / sum(count(*)) OVER (PARTITION BY product, month_start) AS share,
           count(*) FILTER (status = 'APPROVED') / count(*) AS rate
    FROM (SELECT *, {month("biz_date")} AS month_start FROM credit_application)
    GROUP BY product, month_start, channel),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly),
compared AS (
    SELECT coalesce(m.product, e.product) AS product,
           coalesce(m.month_start, e.month_start) AS month_start,
           coalesce(m.channel, e.channel) AS channel,
           coalesce(e.share, 0) AS previous_share, e.rate AS previous_rate,
           coalesce(m.share, 0) AS share, m.rate
    FROM monthly m
    FULL JOIN earlier e ON e.product = m.product AND e.month_start = m.month_start
                       AND e.channel IS NOT DISTINCT FROM m.channel)
SELECT *, (share - previous_share) * list_avg([rate, previous_rate]) AS mix_effect,
       coalesce(rate - previous_rate, 0) * (share + previous_share) / 2 AS rate_effect
FROM compared
SEMI JOIN monthly USING (product, month_start)
SEMI JOIN earlier USING (product, month_start)"""

REPAYMENT_VINTAGE = f"""
WITH loans AS (SELECT * FROM drawdown WHERE status = 'SUCCESS' AND amount IS NOT NULL),
aged AS (
    SELECT *, draw_date + horizon_days <= max(draw_date) OVER () AS matured,
           matured AND settled AND (settled_on > draw_date + horizon_days) IS NOT TRUE AS closed,
           EXISTS (FROM drawdown renewal
                   WHERE renewal.renews_id = loan.drawdown_id AND renewal.status = 'SUCCESS'
                     AND renewal.requested_at > loan.requested_at) AS renewed
    FROM (SELECT *, unnest([7, 30, 60, 90]) AS horizon_days FROM loans) loan)
SELECT {month("draw_date")} AS month_start, product, horizon_days,
       {total("amount", "matured")} AS matured_amount,
       {total("amount", "closed AND NOT renewed")} AS repaid_amount,
       {total("amount", "closed AND renewed")} AS rolled_over_amount,
       {safe_divide("repaid_amount", "matured_amount")} AS repayment_rate
FROM aged
GROUP BY month_start, product, horizon_days"""

REPEAT_BORROWING_COHORTS = f"""
WITH payouts AS (
    SELECT *, row_number() OVER in_order > 1 AS is_repeat,
           {month("first(draw_date) OVER in_order")} AS cohort_month,
           first(product) OVER in_order AS first_product,
           date_diff('month', cohort_month, draw_date) AS month_no
    FROM drawdown WHERE status = 'SUCCESS' AND customer_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY draw_date, requested_at, drawdown_id)),
followed AS (
    SELECT *, unnest(generate_series(
                  0, date_diff('month', cohort_month, (SELECT max(draw_date) FROM payouts))
              ))::INT AS months_since
    FROM payouts)
SELECT cohort_month, first_product, months_since, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (counts) AS repeat_borrowers,
       count(DISTINCT customer_id) FILTER (counts AND product <> first_product)
           AS other_product_borrowers,
       repeat_borrowers - count(DISTINCT customer_id) FILTER (counts AND renews_id IS NULL)
           AS renewal_only_borrowers,
       {total("amount", "counts")} AS repeat_amount,
       {safe_divide("repeat_borrowers", "customers")} AS repeat_rate,
       count(DISTINCT customer_id) FILTER (is_repeat AND month_no <= months_since)
           AS returned_so_far
FROM (SELECT *, is_repeat AND month_no = months_since AS counts FROM followed)
GROUP BY cohort_month, first_product, months_since"""
