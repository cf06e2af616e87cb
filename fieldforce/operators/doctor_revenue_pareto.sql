-- Fewest top doctors holding 50, 80 and 90 percent of doctor revenue.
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
per_doctor AS (
    SELECT hcp_id, sum(revenue_usd) AS rev, sum(rx_count) AS rx FROM priced GROUP BY hcp_id
),
doctors AS (
    SELECT h.hcp_id, h.specialty, h.territory, h.patient_volume_monthly,
           coalesce(d.rev, 0)::BIGINT AS total_revenue, coalesce(d.rx, 0)::BIGINT AS total_rx
    FROM hcps h LEFT JOIN per_doctor d ON h.hcp_id = d.hcp_id
),
seg AS (
    SELECT *, ntile(3) OVER (ORDER BY total_revenue DESC, hcp_id ASC) AS tile,
           CASE ntile(3) OVER (ORDER BY total_revenue DESC, hcp_id ASC)
               WHEN 1 THEN 'Tier 1 - High Value' WHEN 2 THEN 'Tier 2 - Medium Value'
               ELSE 'Tier 3 - Low Value' END AS hcp_segment
    FROM doctors
),
c AS (SELECT row_number() OVER (ORDER BY total_revenue DESC, hcp_id) AS rk,
             sum(total_revenue) OVER (ORDER BY total_revenue DESC, hcp_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM seg),
tot AS (SELECT coalesce(sum(total_revenue), 0) AS rev, count(*) AS n FROM seg),
th AS (SELECT unnest([50, 80, 90]) AS t),
need AS (
    SELECT th.t, CASE WHEN tot.rev = 0 THEN 0 ELSE (SELECT min(rk) FROM c WHERE c.cum * 100 >= tot.rev * th.t) END AS d, tot.n
    FROM th, tot
)
SELECT t::BIGINT AS threshold_pct, d::BIGINT AS doctors_needed,
       CASE WHEN n = 0 THEN NULL ELSE ((d::HUGEINT * 20000 + n) // (2 * n))::DOUBLE / 100 END AS pct_of_doctors
FROM need
