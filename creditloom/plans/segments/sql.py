"""DuckDB SQL equivalents of the customer segment reports."""

from creditloom.plans.sql_fragments import (
    APPROVED_AMOUNT,
    DRAW_COUNTS,
    PAYOUTS_PER_APPLICATION,
    RISK_TIER,
    TIERED_PROFILES,
    month,
    safe_divide,
    total,
)

_TIERED_APPLICATIONS = f"""(
    SELECT *, {RISK_TIER} AS risk_tier, {month("biz_date")} AS month_start,
           p.customer_id IS NOT NULL AS has_profile
    FROM credit_application LEFT JOIN {TIERED_PROFILES} p USING (customer_id))"""

CUSTOMER_GROUPS = """
WITH shown AS (SELECT customer_id, home_region, segment, risk_score FROM customer_profile)
SELECT 'prime' AS criteria_name, * FROM shown
WHERE home_region = '东岚区' AND segment IN ('SALARIED', 'SMALL_BUSINESS')
  AND risk_score >= 5000 AND risk_score < 10000
UNION ALL SELECT 'unscored', * FROM shown WHERE risk_score IS NULL
UNION ALL SELECT 'everyone', * FROM shown"""

CUSTOMER_TIERS = (
    f"SELECT customer_id, risk_score, {RISK_TIER} AS risk_tier FROM {TIERED_PROFILES}"
)

PROFILED_APPLICATIONS = f"""
SELECT application_id, customer_id, product, biz_date, has_profile, home_region, home_city, segment,
       risk_score, risk_tier
FROM {_TIERED_APPLICATIONS}"""

AMOUNT_TO_INCOME = f"""
SELECT application_id, amount, monthly_income,
       {safe_divide("amount", "monthly_income")} AS months_of_income
FROM credit_application LEFT JOIN customer_profile USING (customer_id)"""

WHITELIST_FLAGS = """
SELECT application_id, customer_id, count(list_name) > 0 AS is_listed,
       count(DISTINCT list_name)::INT AS list_count,
       count(*) FILTER (added_on <= biz_date) > 0 AS listed_in_time
FROM credit_application LEFT JOIN whitelist USING (customer_id)
GROUP BY application_id, customer_id"""

WHITELIST_CONVERSION = f"""
WITH listed AS (
    SELECT list_name, customer_id AS member_id, min(added_on) AS added_on
    FROM whitelist WHERE customer_id IS NOT NULL AND added_on IS NOT NULL GROUP BY ALL)
SELECT list_name, added_on, count(DISTINCT member_id) AS members,
       count(DISTINCT customer_id) AS applicants,
       count(DISTINCT customer_id) FILTER (status = 'APPROVED') AS approved_members,
       count(DISTINCT customer_id) FILTER (status = 'APPROVED' AND payouts > 0) AS borrowers,
       {total("paid", "status = 'APPROVED'")} AS drawn_amount,
       {safe_divide("borrowers", "members")} AS conversion_rate
FROM listed
LEFT JOIN credit_application ON customer_id = member_id AND biz_date >= added_on
LEFT JOIN {PAYOUTS_PER_APPLICATION} USING (application_id)
GROUP BY list_name, added_on"""

TARGET_CONVERSION = f"""
SELECT month_start, product, risk_tier, home_region, count(*) AS applications,
       count(DISTINCT customer_id) AS customers, count(*) FILTER (status = 'APPROVED') AS approved,
       {APPROVED_AMOUNT} AS approved_amount, {DRAW_COUNTS}
FROM {_TIERED_APPLICATIONS} LEFT JOIN {PAYOUTS_PER_APPLICATION} USING (application_id)
WHERE segment IN ('SALARIED', 'SELF_EMPLOYED', 'SMALL_BUSINESS')
  AND customer_id IN (SELECT customer_id FROM whitelist WHERE list_name IN ('target', 'pilot'))
GROUP BY month_start, product, risk_tier, home_region"""

CREDIT_CUBE = f"""
SELECT grouping(product, channel, risk_tier)::INT AS total_level, product, channel, risk_tier,
       count(*) AS applications, count(DISTINCT customer_id) AS applicants,
       count(*) FILTER (status = 'APPROVED') AS approved, {APPROVED_AMOUNT} AS approved_amount,
       {safe_divide("approved", "applications")} AS approval_rate
FROM {_TIERED_APPLICATIONS}
GROUP BY CUBE (product, channel, risk_tier)
HAVING applications > 0"""

PAYOUT_ROLLUP = f"""
SELECT (3 - bit_count(grouping(home_region, home_city, segment)))::INT AS depth,
       home_region, home_city, segment, count(*) AS draws, count(DISTINCT customer_id) AS borrowers,
       {total("amount")} AS paid_amount,
       {total("amount", "settled IS NOT TRUE")} AS unsettled_amount
FROM drawdown LEFT JOIN customer_profile USING (customer_id)
WHERE status = 'SUCCESS'
GROUP BY ROLLUP (home_region, home_city, segment)
HAVING draws > 0"""

TOP_EXPOSURES = f"""
WITH exposures AS (
    SELECT product, home_region, customer_id, count(amount) AS draws, {total("amount")} AS exposure
    FROM drawdown LEFT JOIN customer_profile USING (customer_id)
    WHERE status = 'SUCCESS' AND settled IS NOT TRUE AND customer_id IS NOT NULL
    GROUP BY ALL HAVING exposure > 0)
SELECT product, home_region,
       row_number() OVER (region ORDER BY exposure DESC, customer_id)::INT AS rank_no,
       customer_id, draws, exposure, exposure::DOUBLE / sum(exposure) OVER region AS share
FROM exposures
WINDOW region AS (PARTITION BY product, home_region)
QUALIFY rank_no <= 20"""

TIER_MIX_STABILITY = f"""
WITH tiers AS (SELECT risk_tier AS tier FROM tier_band UNION SELECT 'UNTIERED'),
shares AS (
    SELECT product, month_start, tier, count(*) FILTER (risk_tier = tier) AS applications,
           (applications + 0.5)::DOUBLE / (count(*) + 0.5 * (SELECT count(*) FROM tiers)) AS share
    FROM {_TIERED_APPLICATIONS}, tiers
    GROUP BY product, month_start, tier)
SELECT product, month_start, tier AS risk_tier, applications, share,
       arg_min(share, month_start) OVER (PARTITION BY product, tier) AS base_share,
       (share - base_share) * ln(share / base_share) AS psi_term
FROM shares"""

APPLICATION_VELOCITY = f"""
SELECT a.application_id, a.customer_id,
       count(*) FILTER (b.applied_at >= a.applied_at - INTERVAL 24 HOUR) AS prior_1d,
       count(*) FILTER (b.applied_at >= a.applied_at - INTERVAL 168 HOUR) AS prior_7d,
       count(b.application_id) AS prior_30d,
       count(*) FILTER (b.status = 'REJECTED') AS rejected_30d,
       {total("b.amount")} AS asked_30d
FROM credit_application a
LEFT JOIN credit_application b ON b.customer_id = a.customer_id AND b.applied_at < a.applied_at
                              AND b.applied_at >= a.applied_at - INTERVAL 720 HOUR
WHERE a.customer_id IS NOT NULL
GROUP BY ALL"""

CUSTOMER_MASTER = f"""
WITH customers AS (
    SELECT customer_id FROM customer_profile UNION SELECT customer_id FROM whitelist
    UNION SELECT customer_id FROM credit_application UNION SELECT customer_id FROM drawdown),
listed AS (SELECT customer_id, list(DISTINCT list_name) AS names FROM whitelist GROUP BY ALL),
applied AS (
    SELECT customer_id, count(*) AS asked, count(*) FILTER (status = 'APPROVED') AS granted,
           max(biz_date) AS last_applied_on,
           last(annual_rate ORDER BY biz_date, application_id)
               FILTER (status = 'APPROVED' AND annual_rate IS NOT NULL) AS latest_rate
    FROM credit_application GROUP BY customer_id),
paid AS (
    SELECT customer_id, count(*) AS payouts, list(DISTINCT product) AS drawn, sum(amount) AS paid,
           sum(amount) FILTER (settled IS NOT TRUE) AS owed, max(draw_date) AS last_draw_date
    FROM drawdown WHERE status = 'SUCCESS' GROUP BY customer_id)
SELECT customer_id, p.customer_id IS NOT NULL AS has_profile, home_region, home_city, segment,
       {RISK_TIER} AS risk_tier, list_sort(coalesce(names, [])) AS lists,
       coalesce(asked, 0) AS applications, coalesce(granted, 0) AS approved, last_applied_on,
       latest_rate, coalesce(payouts, 0) AS draws, list_sort(coalesce(drawn, [])) AS products,
       coalesce(paid.paid, 0)::DECIMAL(28,2) AS paid_amount,
       coalesce(owed, 0)::DECIMAL(28,2) AS unsettled_amount, last_draw_date
FROM customers
LEFT JOIN {TIERED_PROFILES} p USING (customer_id)
LEFT JOIN listed USING (customer_id)
LEFT JOIN applied USING (customer_id)
LEFT JOIN paid USING (customer_id)
WHERE customer_id IS NOT NULL"""

_SEARCH_DIMENSIONS = "product, channel, month_start, risk_tier, home_region, home_city, segment, is_listed"

LARGE_SEGMENTS = f"""
WITH described AS (
    SELECT product, channel, {month("biz_date")} AS month_start, {RISK_TIER} AS risk_tier,
           home_region, home_city, segment,
           coalesce(customer_id IN (SELECT customer_id FROM whitelist), false) AS is_listed,
           status = 'APPROVED' AS is_approved, is_approved AND payouts > 0 AS is_drawn
    FROM credit_application
    LEFT JOIN {TIERED_PROFILES} USING (customer_id)
    LEFT JOIN {PAYOUTS_PER_APPLICATION} USING (application_id)),
full_cube AS (
    SELECT grouping({_SEARCH_DIMENSIONS})::INT AS total_level, {_SEARCH_DIMENSIONS},
           count(*) AS applications, count(*) FILTER (is_approved) AS approved,
           count(*) FILTER (is_drawn) AS drawn
    FROM described GROUP BY CUBE ({_SEARCH_DIMENSIONS}))
SELECT *, approved / applications AS approval_rate, drawn / applications AS overall_rate,
       overall_rate / (SELECT nullif(drawn, 0) / applications FROM full_cube
                       WHERE total_level = 255) AS lift
FROM full_cube
WHERE applications >= 20 AND 1000 * applications >= (SELECT count(*) FROM described)"""

_GROUPING_BITS = {
    name: 128 >> index for index, name in enumerate(_SEARCH_DIMENSIONS.split(", "))
}
_IS_PARENT = " AND ".join(
    f"p.{name} IS NOT DISTINCT FROM if(dropped = {bit}, NULL, c.{name})"
    for name, bit in _GROUPING_BITS.items()
)

STANDOUT_SEGMENTS = f"""
WITH segments AS ({LARGE_SEGMENTS}),
against_the_rest AS (
    SELECT c.* EXCLUDE (dropped), nullif(p.applications - c.applications, 0) AS rest,
           coalesce((c.overall_rate - (p.drawn - c.drawn) / rest) / nullif(sqrt(
               p.overall_rate * (1 - p.overall_rate) * (1 / c.applications + 1 / rest)), 0), 0) AS z
    FROM (SELECT *, unnest({list(_GROUPING_BITS.values())}) AS dropped FROM segments) c
    JOIN segments p ON p.total_level = c.total_level + dropped AND {_IS_PARENT}
    WHERE c.total_level & dropped = 0)
SELECT * EXCLUDE (rest, z), arg_min(z, abs(z)) AS z_score
FROM against_the_rest GROUP BY ALL
HAVING min(z) * max(z) > 0 AND min(z * z) > 2 * ln((SELECT count(*) FROM segments) / 0.05)"""
