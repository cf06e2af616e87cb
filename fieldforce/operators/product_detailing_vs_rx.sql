-- Detailing calls and samples next to prescriptions per product and month.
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
v AS (SELECT DISTINCT call_id, product_discussed AS product_id, strftime(call_date, '%Y-%m') AS month, samples_dropped
      FROM calls WHERE call_date IS NOT NULL AND product_discussed IS NOT NULL),
d AS (SELECT product_id, month, count(*) AS detail_calls, sum(samples_dropped) AS samples FROM v GROUP BY product_id, month),
r AS (SELECT product_id, month, sum(rx_count) AS total_rx, count(DISTINCT hcp_id) FILTER (WHERE rx_count > 0) AS prescribers
      FROM current_rx GROUP BY product_id, month)
SELECT coalesce(d.product_id, r.product_id) AS product_id, coalesce(d.month, r.month) AS month,
       coalesce(d.detail_calls, 0)::BIGINT AS detail_calls, coalesce(d.samples, 0)::BIGINT AS samples,
       coalesce(r.total_rx, 0)::BIGINT AS total_rx, coalesce(r.prescribers, 0)::BIGINT AS prescribers
FROM d FULL JOIN r ON d.product_id = r.product_id AND d.month = r.month
WHERE coalesce(d.product_id, r.product_id) IN (SELECT product_id FROM products)
