-- Every reason each call cannot be used as it is.
WITH v AS (SELECT DISTINCT call_id, hcp_id, rep_id, call_date, product_discussed FROM calls)
SELECT call_id, 'missing call_date' AS reason FROM v WHERE call_date IS NULL
UNION ALL SELECT call_id, 'missing rep_id' FROM v WHERE rep_id IS NULL
UNION ALL SELECT call_id, 'unknown hcp_id' FROM v WHERE hcp_id NOT IN (SELECT hcp_id FROM hcps)
UNION ALL SELECT call_id, 'unknown rep_id' FROM v WHERE rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM reps)
UNION ALL SELECT call_id, 'unknown product' FROM v WHERE product_discussed IS NOT NULL AND product_discussed NOT IN (SELECT product_id FROM products)
