-- Calls per rep and product detailed, with the product's share.
WITH v AS (SELECT DISTINCT call_id, rep_id, product_discussed FROM calls WHERE rep_id IS NOT NULL AND product_discussed IS NOT NULL),
c AS (SELECT rep_id, product_discussed, count(*) AS calls FROM v GROUP BY rep_id, product_discussed)
SELECT rep_id, product_discussed, calls,
       ((calls::HUGEINT * 20000 + sum(calls) OVER (PARTITION BY rep_id)) // (2 * sum(calls) OVER (PARTITION BY rep_id)))::DOUBLE / 100 AS pct_of_rep_calls
FROM c
