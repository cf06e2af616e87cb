-- Prescriptions in the three months after a detailing visit, with and without samples,
-- for visit months whose follow-up the data covers.
WITH current_rx AS (
    SELECT hcp_id, product_id, month, rx_count FROM prescriptions
    QUALIFY row_number() OVER (PARTITION BY hcp_id, product_id, month ORDER BY received_at DESC) = 1
),
visits AS (
    SELECT product_discussed AS product_id, hcp_id, strftime(call_date, '%Y-%m') AS month,
           bool_or(coalesce(samples_dropped, 0) > 0) AS sampled
    FROM calls
    WHERE product_discussed IS NOT NULL AND call_date IS NOT NULL
      AND product_discussed IN (SELECT product_id FROM products)
      AND strftime(date_trunc('month', call_date) + INTERVAL 3 MONTH, '%Y-%m') <= (SELECT max(month) FROM prescriptions)
    GROUP BY 1, 2, 3
),
per_doctor AS (
    SELECT v.product_id, v.month, v.hcp_id, v.sampled, coalesce(sum(r.rx_count), 0) AS rx_after
    FROM visits v LEFT JOIN current_rx r
      ON r.product_id = v.product_id AND r.hcp_id = v.hcp_id
     AND r.month IN (strftime(CAST(v.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m'),
                     strftime(CAST(v.month || '-01' AS DATE) + INTERVAL 2 MONTH, '%Y-%m'),
                     strftime(CAST(v.month || '-01' AS DATE) + INTERVAL 3 MONTH, '%Y-%m'))
    GROUP BY 1, 2, 3, 4
),
g AS (
    SELECT product_id, month,
           count(*) FILTER (WHERE sampled) AS sampled_doctors,
           coalesce(sum(rx_after) FILTER (WHERE sampled), 0)::BIGINT AS sampled_rx_after,
           count(*) FILTER (WHERE NOT sampled) AS unsampled_doctors,
           coalesce(sum(rx_after) FILTER (WHERE NOT sampled), 0)::BIGINT AS unsampled_rx_after
    FROM per_doctor GROUP BY 1, 2
)
SELECT product_id, month, sampled_doctors, sampled_rx_after, unsampled_doctors, unsampled_rx_after,
       CASE WHEN sampled_doctors > 0 THEN sampled_rx_after / sampled_doctors END AS rx_per_sampled_doctor,
       CASE WHEN unsampled_doctors > 0 THEN unsampled_rx_after / unsampled_doctors END AS rx_per_unsampled_doctor
FROM g
