-- Rows written per analysis table.
WITH current_rx AS (
    SELECT hcp_id, product_id, month FROM prescriptions
    QUALIFY row_number() OVER (PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) = 1
)
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'reps', count(*) FROM reps
UNION ALL SELECT 'hcps', count(*) FROM hcps
UNION ALL SELECT 'calls', count(DISTINCT call_id) FROM calls
UNION ALL SELECT 'prescriptions', count(*) FROM current_rx WHERE product_id IN (SELECT product_id FROM products)
