-- Doctors lacking visits, prescriptions or both.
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
SELECT h.hcp_id, h.territory,
       h.hcp_id IN (SELECT hcp_id FROM calls) AS has_calls,
       h.hcp_id IN (SELECT hcp_id FROM priced) AS has_prescriptions
FROM hcps h
WHERE NOT (h.hcp_id IN (SELECT hcp_id FROM calls) AND h.hcp_id IN (SELECT hcp_id FROM priced))
