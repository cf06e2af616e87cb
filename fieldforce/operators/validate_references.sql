-- Referential check of the seven foreign id columns.
WITH refs AS (
    SELECT 'prescriptions' AS table_name, 'hcp_id' AS column_name, hcp_id AS v, hcp_id IN (SELECT hcp_id FROM hcps) AS ok FROM prescriptions
    UNION ALL SELECT 'calls', 'hcp_id', hcp_id, hcp_id IN (SELECT hcp_id FROM hcps) FROM calls
    UNION ALL SELECT 'assignments', 'hcp_id', hcp_id, hcp_id IN (SELECT hcp_id FROM hcps) FROM assignments
    UNION ALL SELECT 'calls', 'rep_id', rep_id, rep_id IN (SELECT rep_id FROM reps) FROM calls
    UNION ALL SELECT 'assignments', 'rep_id', rep_id, rep_id IN (SELECT rep_id FROM reps) FROM assignments
    UNION ALL SELECT 'prescriptions', 'product_id', product_id, product_id IN (SELECT product_id FROM products) FROM prescriptions
    UNION ALL SELECT 'calls', 'product_discussed', product_discussed, product_discussed IN (SELECT product_id FROM products) FROM calls
)
SELECT table_name, column_name, count(v) AS rows_checked, count(v) FILTER (WHERE NOT ok) AS rows_unmatched,
       count(DISTINCT v) FILTER (WHERE NOT ok) AS distinct_unmatched
FROM refs GROUP BY table_name, column_name
