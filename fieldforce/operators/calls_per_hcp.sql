-- Distinct visits per doctor id of the call log.
SELECT hcp_id, count(DISTINCT call_id) AS call_count FROM calls GROUP BY hcp_id
