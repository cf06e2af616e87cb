-- Rows of the five published result tables.
WITH current_rx AS (
    SELECT hcp_id, product_id, month FROM prescriptions
    QUALIFY row_number() OVER (PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) = 1
),
groups AS (
    SELECT DISTINCT p.product_name, p.therapeutic_area, c.month
    FROM current_rx c JOIN products p ON c.product_id = p.product_id
)
SELECT 'hcp_segmentation' AS table_name, count(*) AS row_count FROM hcps
UNION ALL SELECT 'call_planning', count(*) FROM hcps
UNION ALL SELECT 'incentive_compensation', count(*) FROM reps
UNION ALL SELECT 'marketing_analytics', count(*) FROM groups
UNION ALL SELECT 'segment_summary', least(count(*), 3) FROM hcps
