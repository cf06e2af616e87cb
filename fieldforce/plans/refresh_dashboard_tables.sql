-- Rows of the nine dashboard tables.
WITH current_rx AS (
    SELECT hcp_id, product_id, month, rx_count, received_at FROM prescriptions
    QUALIFY row_number() OVER (PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) = 1
),
priced AS (
    SELECT c.hcp_id, c.month, c.rx_count * p.list_price_usd AS revenue_usd, p.product_name, p.therapeutic_area
    FROM current_rx c JOIN products p ON c.product_id = p.product_id
),
per_doctor AS (SELECT hcp_id, sum(revenue_usd) AS rev FROM priced GROUP BY hcp_id),
doctors AS (
    SELECT h.hcp_id, coalesce(d.rev, 0) AS total_revenue FROM hcps h LEFT JOIN per_doctor d ON h.hcp_id = d.hcp_id
),
seg AS (SELECT hcp_id, ntile(3) OVER (ORDER BY total_revenue DESC, hcp_id) AS tile FROM doctors),
calls_n AS (SELECT hcp_id, count(DISTINCT call_id) AS n FROM calls GROUP BY hcp_id),
plan AS (
    SELECT s.tile, coalesce(c.n, 0) AS actual, CASE s.tile WHEN 1 THEN 12 WHEN 2 THEN 6 ELSE 3 END AS rec
    FROM seg s LEFT JOIN calls_n c ON s.hcp_id = c.hcp_id
),
actions AS (
    SELECT tile, CASE WHEN actual < rec THEN 'U' WHEN actual::DOUBLE > rec * 1.3 THEN 'O' ELSE 'T' END AS a FROM plan
),
mkt AS (SELECT DISTINCT product_name, therapeutic_area, month FROM priced)
SELECT 'segment_revenue_share' AS table_name, least(count(*), 3) AS row_count FROM hcps
UNION ALL SELECT 'segmentation_kpis', 1
UNION ALL SELECT 'volume_vs_revenue', count(*) FROM hcps
UNION ALL SELECT 'action_distribution', count(DISTINCT a) FROM actions
UNION ALL SELECT 'high_value_under_called', count(*) FROM actions WHERE tile = 1 AND a = 'U'
UNION ALL SELECT 'incentive_kpis', 1
UNION ALL SELECT 'rep_leaderboard', count(*) FROM reps
UNION ALL SELECT 'monthly_product_trend', count(*) FROM (SELECT DISTINCT month, product_name FROM mkt)
UNION ALL SELECT 'area_revenue', count(*) FROM (SELECT DISTINCT therapeutic_area FROM mkt)
