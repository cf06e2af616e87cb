-- Doctors and reps per doctor territory.
WITH t AS (SELECT territory, count(*) AS hcp_count FROM hcps GROUP BY territory),
r AS (SELECT territory, count(*) AS n FROM reps WHERE territory IS NOT NULL GROUP BY territory)
SELECT t.territory, t.hcp_count, coalesce(r.n, 0)::BIGINT AS rep_count, coalesce(r.n, 0) > 0 AS has_reps
FROM t LEFT JOIN r ON t.territory = r.territory
