-- Payout and pay band per rep.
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
    SELECT hcp_id, sum(revenue_usd) AS rev FROM priced GROUP BY hcp_id
),
pairs AS (SELECT DISTINCT hcp_id, rep_id FROM assignments),
sales AS (
    SELECT a.rep_id, coalesce(sum(d.rev), 0) AS s FROM per_doctor d JOIN pairs a ON d.hcp_id = a.hcp_id GROUP BY a.rep_id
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
)
SELECT * FROM ic
