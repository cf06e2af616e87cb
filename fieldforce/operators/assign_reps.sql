-- One rep per doctor: number the territory's reps from 0 by rep_id and take
-- (first 8 hex digits of md5(hcp_id)) mod n; with no rep in the territory, do the
-- same over all reps.
WITH local_reps AS (
    SELECT rep_id, territory, row_number() OVER (PARTITION BY territory ORDER BY rep_id) - 1 AS n,
           count(*) OVER (PARTITION BY territory) AS size
    FROM reps WHERE territory IS NOT NULL
),
all_reps AS (SELECT rep_id, row_number() OVER (ORDER BY rep_id) - 1 AS n, count(*) OVER () AS size FROM reps),
sizes AS (SELECT DISTINCT territory, size FROM local_reps),
doctors AS (
    SELECT h.hcp_id, h.territory, s.size, ('0x' || substr(md5(h.hcp_id), 1, 8))::BIGINT AS hv
    FROM hcps h LEFT JOIN sizes s ON h.territory = s.territory
)
SELECT d.hcp_id, coalesce(l.rep_id, a.rep_id) AS rep_id, d.size IS NULL AS assigned_by_fallback
FROM doctors d
LEFT JOIN local_reps l ON d.size IS NOT NULL AND l.territory = d.territory AND l.n = d.hv % d.size
LEFT JOIN all_reps a ON d.size IS NULL AND a.n = d.hv % a.size
