-- Doctors whose months fall into two parts of different level, with the split that explains most.
WITH latest AS (
    SELECT hcp_id, product_id, month, arg_max(coalesce(rx_count, 0), received_at) AS rx_count
    FROM prescriptions GROUP BY ALL
),
monthly AS (
    SELECT hcp_id, CAST(month[6:] AS int) AS m, sum(rx_count) AS rx
    FROM latest SEMI JOIN products USING (product_id)
    WHERE month BETWEEN '2025-01' AND '2025-12' GROUP BY ALL
),
series AS (
    SELECT hcp_id, m, coalesce(rx, 0) AS rx
    FROM (SELECT hcp_id, unnest(range(1, 13)) AS m FROM hcps) LEFT JOIN monthly USING (hcp_id, m)
),
splits AS (
    SELECT hcp_id, s, avg(rx) FILTER (m < s) AS mean_before, avg(rx) FILTER (m >= s) AS mean_after,
           12 * sum(rx * rx) - sum(rx) ** 2 AS deviations,
           -- the share of deviations that the two levels explain, times deviations and 30240 to stay whole
           ((13 - s) * sum(rx) FILTER (m < s) - (s - 1) * sum(rx) FILTER (m >= s)) ** 2 * (30240 // ((s - 1) * (13 - s))) AS explained
    FROM series, range(4, 11) AS starts(s) GROUP BY hcp_id, s
)
SELECT hcp_id, '2025-' || lpad(CAST(s AS varchar), 2, '0') AS break_month, mean_before, mean_after,
       explained / (30240 * deviations) AS strength
FROM splits
WHERE deviations > 0
QUALIFY row_number() OVER (PARTITION BY hcp_id ORDER BY explained DESC, s) = 1 AND explained * 10 >= 7 * 30240 * deviations
