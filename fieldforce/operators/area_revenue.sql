-- Revenue per therapeutic area.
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
totals AS (
    SELECT product_name, therapeutic_area, month, sum(rx_count)::BIGINT AS total_rx,
           sum(revenue_usd)::BIGINT AS total_revenue
    FROM priced GROUP BY product_name, therapeutic_area, month
),
mkt AS (
    SELECT *, CASE WHEN total_revenue IS NULL OR mt IS NULL OR mt = 0 THEN NULL
                   ELSE ((total_revenue::HUGEINT * 20000 + mt) // (2 * mt))::DOUBLE / 100 END AS pct_of_month_revenue
    FROM (SELECT *, sum(total_revenue) OVER (PARTITION BY month) AS mt FROM totals)
)
SELECT therapeutic_area, sum(total_revenue)::BIGINT AS total_revenue FROM mkt GROUP BY therapeutic_area
