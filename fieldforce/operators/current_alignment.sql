-- Distinct pairs of known doctors and reps, flagging shared doctors.
WITH p AS (SELECT DISTINCT hcp_id, rep_id FROM assignments
           WHERE hcp_id IN (SELECT hcp_id FROM hcps) AND rep_id IN (SELECT rep_id FROM reps))
SELECT hcp_id, rep_id, count(*) OVER (PARTITION BY hcp_id) > 1 AS shared FROM p
