-- Keyed prescription table: per (hcp_id, product_id, month) the latest delivery.
SELECT hcp_id, product_id, month, rx_count, received_at
FROM prescriptions
QUALIFY row_number() OVER (PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) = 1
