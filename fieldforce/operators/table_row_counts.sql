-- Rows of each feed as given.
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'reps', count(*) FROM reps
UNION ALL SELECT 'hcps', count(*) FROM hcps
UNION ALL SELECT 'assignments', count(*) FROM assignments
UNION ALL SELECT 'calls', count(*) FROM calls
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
