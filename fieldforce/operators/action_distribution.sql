-- Doctors per call-plan action.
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
call_counts AS (
    SELECT hcp_id, count(DISTINCT call_id) AS n FROM calls GROUP BY hcp_id
),
planned AS (
    SELECT s.*, s.hcp_segment AS segment,
           CASE s.tile WHEN 1 THEN 12 WHEN 2 THEN 6 ELSE 3 END::BIGINT AS recommended_annual_calls,
           coalesce(c.n, 0)::BIGINT AS actual_calls
    FROM seg s LEFT JOIN call_counts c ON s.hcp_id = c.hcp_id
),
plan AS (
    SELECT *, actual_calls - recommended_annual_calls AS call_gap,
           CASE WHEN actual_calls < recommended_annual_calls THEN 'UNDER-CALLED - Increase Visits'
                WHEN actual_calls::DOUBLE > recommended_annual_calls::DOUBLE * 1.3 THEN 'OVER-CALLED - Reallocate Time'
                ELSE 'ON TARGET' END AS call_plan_action
    FROM planned
)
SELECT call_plan_action, count(*) AS hcp_count FROM plan GROUP BY call_plan_action
