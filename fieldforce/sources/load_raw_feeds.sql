-- Rows read, loaded and rejected per feed: a row is rejected when a required
-- column is NULL or a month is not YYYY-MM with a month from 01 to 12.
WITH checks AS (
    SELECT 'products' AS table_name, product_id IS NULL AS bad FROM products
    UNION ALL SELECT 'reps', rep_id IS NULL FROM reps
    UNION ALL SELECT 'hcps', hcp_id IS NULL FROM hcps
    UNION ALL SELECT 'assignments', hcp_id IS NULL OR rep_id IS NULL FROM assignments
    UNION ALL SELECT 'calls', call_id IS NULL OR hcp_id IS NULL OR received_at IS NULL FROM calls
    UNION ALL SELECT 'prescriptions', hcp_id IS NULL OR product_id IS NULL OR month IS NULL OR received_at IS NULL
                     OR NOT regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') FROM prescriptions
)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT bad) AS rows_loaded,
       count(*) FILTER (WHERE bad) AS rows_rejected
FROM checks GROUP BY table_name
