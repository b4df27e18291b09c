"""DuckDB SQL equivalents of the linked account and loan renewal queries."""

LINKED_CUSTOMER_GROUPS = """
WITH RECURSIVE holders AS (
    SELECT customer_id, 'phone ' || phone_token AS token
    FROM customer_profile WHERE phone_token <> ''
    UNION ALL
    SELECT customer_id, 'device ' || device_token FROM customer_profile WHERE device_token <> ''),
spokes AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY token) AS hub FROM holders),
links(here, there) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes),
reachable(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM customer_profile
    WHERE customer_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT origin, there FROM reachable JOIN links ON here = customer_id WHERE origin < there),
owed AS (
    SELECT customer_id, sum(amount) AS unsettled FROM drawdown
    WHERE status = 'SUCCESS' AND settled IS NOT TRUE GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER members AS group_size,
       coalesce(sum(unsettled) OVER members, 0)::DECIMAL(28,2) AS group_unsettled
FROM (SELECT customer_id, min(origin) AS group_id FROM reachable GROUP BY customer_id)
LEFT JOIN owed USING (customer_id)
WINDOW members AS (PARTITION BY group_id)"""

RENEWAL_CHAINS = """
WITH RECURSIVE payouts AS (SELECT * FROM drawdown WHERE status = 'SUCCESS'),
links AS (
    SELECT c.drawdown_id AS child, p.drawdown_id AS parent
    FROM payouts c
    JOIN payouts p ON p.drawdown_id = c.renews_id AND p.requested_at < c.requested_at),
traced(drawdown_id, root_id, renewals) AS (
    SELECT drawdown_id, drawdown_id, 0 FROM payouts ANTI JOIN links ON child = drawdown_id
    UNION ALL
    SELECT child, root_id, renewals + 1 FROM traced JOIN links ON parent = drawdown_id)
SELECT t.*, (own.draw_date - root.draw_date)::INT AS age_days,
       ((own.annual_rate - root.annual_rate) * 10000)::DECIMAL(12,2) AS change_bp
FROM traced t
JOIN payouts own ON own.drawdown_id = t.drawdown_id
JOIN payouts root ON root.drawdown_id = t.root_id"""

LOAN_BOOK_AGING = f"""
SELECT product, (30 * floor(age / 30))::INT AS booked_age_from,
       (30 * floor((age + age_days) / 30))::INT AS true_age_from, count(*) AS draws,
       count(*) FILTER (renewals > 0) AS renewed_draws,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS unsettled_amount
FROM (SELECT *, max(draw_date) OVER () - draw_date AS age
      FROM drawdown JOIN ({RENEWAL_CHAINS}) USING (drawdown_id))
WHERE settled IS NOT TRUE
GROUP BY ALL"""
