-- Revenue of the latest prescription deliveries by doctor territory and specialty.
SELECT h.territory,
       h.specialty,
       count(DISTINCT c.hcp_id) AS prescribers,
       sum(c.rx_count) AS total_rx,
       sum(c.rx_count * p.list_price_usd) AS total_revenue
FROM (
    SELECT hcp_id, product_id, month, rx_count,
           row_number() OVER (PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) AS delivery_rank
    FROM prescriptions
) c
JOIN products p ON c.product_id = p.product_id
JOIN hcps h ON c.hcp_id = h.hcp_id
WHERE c.delivery_rank = 1
GROUP BY h.territory, h.specialty
