-- Exact call-length figures per rep.
WITH v AS (SELECT DISTINCT call_id, rep_id, call_duration_min FROM calls WHERE rep_id IS NOT NULL AND call_duration_min IS NOT NULL)
SELECT rep_id, count(*) AS timed_calls, avg(call_duration_min) AS mean_duration_min,
       quantile_cont(call_duration_min, 0.5) AS median_duration_min, max(call_duration_min) AS max_duration_min
FROM v GROUP BY rep_id
