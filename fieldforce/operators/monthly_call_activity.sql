-- Calls, doctors, samples and mean length per rep and month.
WITH v AS (SELECT DISTINCT call_id, rep_id, hcp_id, call_date, samples_dropped, call_duration_min
           FROM calls WHERE rep_id IS NOT NULL AND call_date IS NOT NULL)
SELECT rep_id, strftime(call_date, '%Y-%m') AS month, count(*) AS calls, count(DISTINCT hcp_id) AS doctors_called,
       coalesce(sum(samples_dropped), 0)::BIGINT AS samples, avg(call_duration_min) AS avg_duration_min
FROM v GROUP BY rep_id, strftime(call_date, '%Y-%m')
