-- Pairs of products that the same doctors prescribe.
WITH current_rx AS (
    SELECT hcp_id, product_id, month, rx_count FROM prescriptions
    QUALIFY row_number() OVER (PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) = 1
),
prescribed AS (
    SELECT c.hcp_id, p.product_name, c.month, c.rx_count * p.list_price_usd AS revenue
    FROM current_rx c JOIN products p USING (product_id)
    WHERE c.rx_count > 0 AND c.hcp_id IN (SELECT hcp_id FROM hcps)
),
names AS (SELECT DISTINCT hcp_id, product_name FROM prescribed),
doctors AS (SELECT product_name, count(*) AS n FROM names GROUP BY product_name),
pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS doctors_both
    FROM names a JOIN names b ON a.hcp_id = b.hcp_id AND a.product_name < b.product_name GROUP BY 1, 2
)
SELECT product_a, product_b, a.n AS doctors_a, b.n AS doctors_b, doctors_both,
       doctors_both * (SELECT count(DISTINCT hcp_id) FROM names) / (a.n * b.n) AS lift
FROM pairs JOIN doctors a ON a.product_name = product_a JOIN doctors b ON b.product_name = product_b
