-- Alignments of known doctors to known reps of another known territory.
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
pairs AS (SELECT DISTINCT hcp_id, rep_id FROM assignments)
SELECT p.hcp_id, s.territory AS hcp_territory, p.rep_id, r.territory AS rep_territory, s.total_revenue, s.hcp_segment
FROM pairs p JOIN seg s ON p.hcp_id = s.hcp_id JOIN reps r ON p.rep_id = r.rep_id
WHERE trim(s.territory) <> '' AND trim(r.territory) <> '' AND trim(s.territory) <> trim(r.territory)
