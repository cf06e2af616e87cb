-- Doctors whose first month prescribing a product name is that month.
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
f AS (SELECT product_name, hcp_id, min(month) AS month FROM priced WHERE rx_count > 0 GROUP BY product_name, hcp_id)
SELECT product_name, month, count(*) AS new_prescribers FROM f GROUP BY product_name, month
