-- Calls by a rep not aligned to the visited doctor.
WITH v AS (SELECT DISTINCT call_id, hcp_id, rep_id FROM calls WHERE rep_id IS NOT NULL),
pairs AS (SELECT DISTINCT hcp_id, rep_id FROM assignments),
al AS (SELECT hcp_id, list_sort(list(rep_id)) AS reps FROM pairs GROUP BY hcp_id)
SELECT v.call_id, v.hcp_id, v.rep_id, coalesce(al.reps, []::VARCHAR[]) AS aligned_reps
FROM v LEFT JOIN al ON v.hcp_id = al.hcp_id
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.hcp_id = v.hcp_id AND p.rep_id = v.rep_id)
