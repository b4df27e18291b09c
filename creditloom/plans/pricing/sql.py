"""DuckDB SQL equivalents of the price monitoring queries."""

from creditloom.plans.sql_fragments import (
    PAYOUTS_PER_APPLICATION,
    PRICE_CHANGES,
    RISK_TIER,
    TIERED_PROFILES,
    control_chart,
    month,
    safe_divide,
    total,
)

LABELLED_PRICES = f"""
SELECT application_id, customer_id, product, biz_date, annual_rate, previous_rate, change_bp,
       price_label
FROM {PRICE_CHANGES}"""

RAISE_SUMMARY = f"""
SELECT biz_date, product, count(*) AS approvals, count(previous_rate) AS compared,
       count(*) FILTER (change_bp > 0) AS raised, count(*) FILTER (change_bp < 0) AS lowered,
       {safe_divide("raised", "compared")} AS raised_share,
       avg(change_bp) FILTER (change_bp > 0) AS mean_rise_bp
FROM {PRICE_CHANGES}
GROUP BY biz_date, product"""

RAISE_ALERTS = f"""
SELECT biz_date, product, compared, raised, raised_share, baseline_rate, z_score, alert
FROM {control_chart(RAISE_SUMMARY, "raised", "compared")}"""

DRAW_RATES_BY_LABEL = f"""
SELECT product, {RISK_TIER} AS risk_tier, price_label,
       count(*) AS approvals, count(payouts) AS drawn,
       {total("amount")} AS approved_amount, {total("paid")} AS drawn_amount,
       {safe_divide("drawn", "approvals")} AS draw_rate,
       {safe_divide("drawn_amount", "approved_amount")} AS utilisation
FROM {PRICE_CHANGES}
LEFT JOIN {TIERED_PROFILES} USING (customer_id)
LEFT JOIN {PAYOUTS_PER_APPLICATION} USING (application_id)
GROUP BY product, risk_tier, price_label"""

BORROWING_AROUND_RAISES = f"""
SELECT r.application_id, customer_id, product, biz_date,
       count(*) FILTER (draw_date - biz_date BETWEEN -30 AND -1) AS draws_before,
       {total("d.amount", "draw_date - biz_date BETWEEN -30 AND -1")} AS amount_before,
       count(*) FILTER (draw_date - biz_date BETWEEN 0 AND 29) AS draws_after,
       {total("d.amount", "draw_date - biz_date BETWEEN 0 AND 29")} AS amount_after
FROM {PRICE_CHANGES} r
LEFT JOIN (FROM drawdown WHERE status = 'SUCCESS') d USING (customer_id, product)
WHERE change_bp > 0
GROUP BY ALL"""

DRAW_PRICE_VERDICTS = f"""
SELECT drawdown_id, p.application_id AS pricing_id, p.annual_rate AS rate_in_force,
       d.annual_rate AS charged_rate,
       ((charged_rate - rate_in_force) * 10000)::DECIMAL(12,2) AS gap_bp,
       CASE sign(gap_bp) WHEN 1 THEN 'ABOVE' WHEN -1 THEN 'BELOW' WHEN 0 THEN 'EQUAL'
            ELSE 'UNKNOWN' END AS verdict
FROM drawdown d
LEFT JOIN {PRICE_CHANGES} p
       ON p.customer_id = d.customer_id AND p.product = d.product AND applied_at <= requested_at
WHERE d.status = 'SUCCESS'
QUALIFY row_number() OVER (
    PARTITION BY drawdown_id ORDER BY applied_at DESC, p.application_id DESC) = 1"""

TIER_PRICE_COMPLIANCE = f"""
SELECT {month("biz_date")} AS month_start, product, risk_tier, count(*) AS approvals,
       count(*) FILTER (annual_rate IS NULL) AS unpriced,
       count(*) FILTER (annual_rate < min_rate) AS below_range,
       count(*) FILTER (annual_rate BETWEEN min_rate AND max_rate) AS in_range,
       count(*) FILTER (annual_rate >= min_rate AND annual_rate > max_rate) AS above_range,
       {total("amount", "annual_rate >= min_rate AND annual_rate > max_rate")} AS above_amount
FROM credit_application
JOIN {TIERED_PROFILES} USING (customer_id)
JOIN tier_band ON risk_tier = band
WHERE status = 'APPROVED'
GROUP BY ALL"""

REPRICING_WATCH = f"""
WITH RECURSIVE daily AS (
    SELECT product, {RISK_TIER} AS risk_tier, biz_date, count(*) AS compared,
           count(*) FILTER (change_bp > 0) AS raised
    FROM {PRICE_CHANGES} LEFT JOIN {TIERED_PROFILES} USING (customer_id)
    WHERE previous_rate IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY product, risk_tier ORDER BY biz_date) AS day_no,
           (SELECT (sum(raised)::DOUBLE + 0.5) / (sum(compared) + 1) FROM daily b
            WHERE b.product = d.product AND b.risk_tier = d.risk_tier
                  AND d.biz_date - b.biz_date BETWEEN 1 AND 56) AS usual_share
    FROM daily d),
walk (product, risk_tier, day_no, millionths, rising_since) AS (
    SELECT product, risk_tier, 0::BIGINT, 0::BIGINT, NULL::DATE FROM steps WHERE day_no = 1
    UNION ALL
    SELECT s.product, s.risk_tier, s.day_no,
           greatest(0, millionths + coalesce(
               floor(1e6 * (raised * ln(2) - compared * ln(1 + usual_share))), 0))::BIGINT AS next,
           if(next > 0, coalesce(rising_since, biz_date), NULL)
    FROM walk w JOIN steps s
      ON s.product = w.product AND s.risk_tier = w.risk_tier AND s.day_no = w.day_no + 1)
SELECT product, risk_tier, biz_date, compared, raised, usual_share, millionths / 1e6 AS evidence,
       rising_since, evidence > ln(365) AS alarm
FROM steps JOIN walk USING (product, risk_tier, day_no)"""
