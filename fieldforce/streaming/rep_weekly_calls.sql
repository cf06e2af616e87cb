-- Calls and distinct doctors per rep and Monday-start week of the visit date.
WITH v AS (SELECT DISTINCT call_id, rep_id, hcp_id, call_date FROM calls WHERE rep_id IS NOT NULL AND call_date IS NOT NULL)
SELECT rep_id, date_trunc('week', call_date)::DATE AS week_start, count(*) AS calls, count(DISTINCT hcp_id) AS doctors_called
FROM v GROUP BY rep_id, date_trunc('week', call_date)::DATE
