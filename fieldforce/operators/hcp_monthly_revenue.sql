-- Revenue and prescriptions per known doctor and month.
WITH current_rx AS (
    SELECT hcp_id, product_id, month, rx_count, received_at
    FROM prescriptions
    QUALIFY row_number() OVER (PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) = 1
),
priced AS (
    SELECT c.hcp_id, c.product_id, c.month, c.rx_count, p.list_price_usd,
           c.rx_count * p.list_price_usd AS revenue_usd, p.product_name, p.therapeutic_area
    FROM current_rx c JOIN products p ON c.product_id = p.product_id
)
SELECT hcp_id, month, coalesce(sum(rx_count), 0)::BIGINT AS total_rx, coalesce(sum(revenue_usd), 0)::BIGINT AS total_revenue
FROM priced WHERE hcp_id IN (SELECT hcp_id FROM hcps) GROUP BY hcp_id, month
