-- Doctors who prescribed a product in the first half of the year and not in the last quarter.
WITH current_rx AS (
    SELECT hcp_id, product_id, month, rx_count FROM prescriptions
    QUALIFY row_number() OVER (PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) = 1
),
prescribed AS (
    SELECT c.hcp_id, p.product_name, c.month, c.rx_count * p.list_price_usd AS revenue
    FROM current_rx c JOIN products p USING (product_id)
    WHERE c.rx_count > 0 AND c.hcp_id IN (SELECT hcp_id FROM hcps)
)
SELECT hcp_id, product_name,
       coalesce(sum(revenue) FILTER (WHERE month BETWEEN '2025-01' AND '2025-06'), 0)::BIGINT AS first_half_revenue
FROM prescribed GROUP BY hcp_id, product_name
HAVING count(*) FILTER (WHERE month BETWEEN '2025-01' AND '2025-06') > 0
   AND count(*) FILTER (WHERE month BETWEEN '2025-10' AND '2025-12') = 0
