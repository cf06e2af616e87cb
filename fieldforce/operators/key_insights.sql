-- One headline row: under-called top-tier doctors, total payout, top product.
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
),
per_doctor_rev AS (
    SELECT hcp_id, sum(revenue_usd) AS rev FROM priced GROUP BY hcp_id
),
pairs AS (SELECT DISTINCT hcp_id, rep_id FROM assignments),
sales AS (
    SELECT a.rep_id, coalesce(sum(d.rev), 0) AS s FROM per_doctor_rev d JOIN pairs a ON d.hcp_id = a.hcp_id GROUP BY a.rep_id
),
att AS (
    SELECT r.rep_id, r.rep_name, r.territory, r.tenure_years, r.annual_target_usd,
           coalesce(s.s, 0)::BIGINT AS actual_sales_usd,
           CASE WHEN r.annual_target_usd IS NULL OR r.annual_target_usd = 0 THEN NULL
                ELSE round_even(coalesce(s.s, 0)::DOUBLE / r.annual_target_usd::DOUBLE * 100.0 * 10.0, 0) / 10.0 END AS attainment_pct
    FROM reps r LEFT JOIN sales s ON r.rep_id = s.rep_id
),
ic AS (
    SELECT rep_id, rep_name, territory, annual_target_usd, actual_sales_usd, attainment_pct,
           CASE WHEN attainment_pct < 80 THEN 0::DECIMAL(38,6)
                WHEN attainment_pct < 100 THEN annual_target_usd::DECIMAL(38,6) * 0.05
                WHEN attainment_pct < 120 THEN annual_target_usd::DECIMAL(38,6) * 0.10
                WHEN attainment_pct IS NOT NULL THEN annual_target_usd::DECIMAL(38,6) * 0.10
                     + (actual_sales_usd::DECIMAL(38,6) - annual_target_usd::DECIMAL(38,6) * 1.2) * 0.15
           END::DOUBLE AS incentive_payout_usd,
           CASE WHEN attainment_pct < 80 THEN 'Below Threshold - No Payout'
                WHEN attainment_pct < 100 THEN 'Threshold Met'
                WHEN attainment_pct < 120 THEN 'Target Achieved'
                WHEN attainment_pct IS NOT NULL THEN 'Accelerator Tier' END AS ic_tier
    FROM att
),
pr AS (SELECT product_name, sum(revenue_usd) AS total_revenue FROM priced GROUP BY product_name, therapeutic_area, month),
pn AS (SELECT product_name, sum(total_revenue) AS total_revenue FROM pr GROUP BY product_name)
SELECT (SELECT count(*) FROM plan WHERE segment = 'Tier 1 - High Value' AND call_plan_action LIKE '%UNDER-CALLED%') AS high_value_under_called,
       (SELECT coalesce(sum(incentive_payout_usd::DECIMAL(20,2)), 0)::DOUBLE FROM ic) AS total_payout_usd,
       '$' || format('{:,}', round_even((SELECT coalesce(sum(incentive_payout_usd::DECIMAL(20,2)), 0) FROM ic), 0)::BIGINT) AS total_payout_text,
       (SELECT product_name FROM pn WHERE total_revenue IS NOT NULL AND product_name IS NOT NULL ORDER BY total_revenue DESC, product_name LIMIT 1) AS top_product
