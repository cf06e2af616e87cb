-- Least-squares plane of yearly prescriptions on calls and potential score.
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
m AS (SELECT max(patient_volume_monthly) AS v FROM hcps),
s AS (SELECT hcp_id,
       CASE WHEN patient_volume_monthly IS NULL OR hospital_affiliated IS NULL OR years_in_practice IS NULL OR m.v IS NULL OR m.v = 0 THEN NULL
            ELSE least(greatest(patient_volume_monthly::DOUBLE / m.v::DOUBLE * 50.0 + hospital_affiliated::DOUBLE * 15.0
                                + years_in_practice::DOUBLE / 35.0 * 20.0, 0.0), 100.0) END AS score
      FROM hcps, m),
c AS (SELECT hcp_id, count(DISTINCT call_id) AS n FROM calls GROUP BY hcp_id),
obs AS (
    SELECT seg.total_rx::DOUBLE AS y, coalesce(c.n, 0)::DOUBLE AS x1, s.score AS x2
    FROM s JOIN seg ON s.hcp_id = seg.hcp_id LEFT JOIN c ON s.hcp_id = c.hcp_id
    WHERE s.score IS NOT NULL
),
mo AS (
    SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
           var_pop(x1) AS v11, var_pop(x2) AS v22, var_pop(y) AS vyy,
           covar_pop(x1, x2) AS c12, covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y
    FROM obs
),
fit AS (
    SELECT *, v11 * v22 - c12 * c12 AS det FROM mo
),
coef AS (
    SELECT n, my, m1, m2, vyy, c1y, c2y,
           CASE WHEN n >= 3 AND det > 0 AND det > 1e-12 * v11 * v22 THEN (c1y * v22 - c2y * c12) / det END AS b1,
           CASE WHEN n >= 3 AND det > 0 AND det > 1e-12 * v11 * v22 THEN (c2y * v11 - c1y * c12) / det END AS b2
    FROM fit
)
SELECT n::BIGINT AS n_doctors, my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_calls, b2 AS coef_score,
       CASE WHEN vyy > 0 THEN (b1 * c1y + b2 * c2y) / vyy END AS r_squared
FROM coef
