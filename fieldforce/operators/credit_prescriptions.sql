-- Priced prescriptions once per aligned rep.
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
pairs AS (SELECT DISTINCT hcp_id, rep_id FROM assignments)
SELECT p.hcp_id, p.product_id, p.month, a.rep_id, p.revenue_usd FROM priced p JOIN pairs a ON p.hcp_id = a.hcp_id
