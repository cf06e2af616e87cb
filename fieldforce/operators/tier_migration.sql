-- Tier in the first half of the year against the second half.
WITH current_rx AS (
    SELECT hcp_id, product_id, month, rx_count, received_at
    FROM prescriptions
    QUALIFY row_number() OVER (PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) = 1
),
priced AS (
    SELECT c.hcp_id, c.product_id, c.month, c.rx_count, p.list_price_usd,
           c.rx_count * p.list_price_usd AS revenue_usd, p.product_name, p.therapeutic_area
    FROM current_rx c JOIN products p ON c.product_id = p.product_id
),
d AS (
    SELECT h.hcp_id,
           coalesce(sum(p.revenue_usd) FILTER (WHERE p.month BETWEEN '2025-01' AND '2025-06'), 0) AS r1,
           coalesce(sum(p.revenue_usd) FILTER (WHERE p.month BETWEEN '2025-07' AND '2025-12'), 0) AS r2
    FROM hcps h LEFT JOIN priced p ON h.hcp_id = p.hcp_id GROUP BY h.hcp_id
),
t AS (SELECT hcp_id, ntile(3) OVER (ORDER BY r1 DESC, hcp_id) AS t1, ntile(3) OVER (ORDER BY r2 DESC, hcp_id) AS t2 FROM d)
SELECT hcp_id,
       CASE t1 WHEN 1 THEN 'Tier 1 - High Value' WHEN 2 THEN 'Tier 2 - Medium Value' ELSE 'Tier 3 - Low Value' END AS tier_h1,
       CASE t2 WHEN 1 THEN 'Tier 1 - High Value' WHEN 2 THEN 'Tier 2 - Medium Value' ELSE 'Tier 3 - Low Value' END AS tier_h2,
       CASE WHEN t2 < t1 THEN 'up' WHEN t2 > t1 THEN 'down' ELSE 'same' END AS movement
FROM t
