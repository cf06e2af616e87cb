-- Doctors still waiting to prescribe a product, by months since it was first presented to them.
WITH latest AS (
    SELECT hcp_id, product_id, month, arg_max(coalesce(rx_count, 0), received_at) AS rx_count
    FROM prescriptions GROUP BY ALL
),
firsts AS (
    SELECT hcp_id, product_name, min(month) AS first_month
    FROM latest JOIN products USING (product_id)
    WHERE rx_count > 0 AND month BETWEEN '2025-01' AND '2025-12' GROUP BY ALL
),
pairs AS (
    SELECT hcp_id, product_name, min(month(call_date)) AS start
    FROM calls JOIN products ON product_id = product_discussed
    WHERE call_date BETWEEN '2025-01-01' AND '2025-12-31' GROUP BY ALL
),
waits AS (
    SELECT product_name, start, CAST(first_month[6:] AS int) - start AS gap
    FROM pairs LEFT JOIN firsts USING (hcp_id, product_name)
),
curve AS (
    SELECT product_name, n AS months_since, count(*) AS waiting, count(*) FILTER (gap = n) AS first_prescriptions
    FROM waits, range(1, 12) AS months(n)
    WHERE start + n <= 12 AND (gap IS NULL OR gap >= n) GROUP BY ALL
)
SELECT c.product_name, c.months_since, c.waiting, c.first_prescriptions,
       (SELECT product(1 - e.first_prescriptions / e.waiting) FROM curve e
        WHERE e.product_name = c.product_name AND e.months_since <= c.months_since) AS share_waiting
FROM curve c
