WITH visits AS (SELECT DISTINCT hcp_id, call_date AS last_visit FROM calls WHERE call_date IS NOT NULL),
followed AS (
    SELECT *, lead(last_visit) OVER (PARTITION BY hcp_id ORDER BY last_visit) AS next_visit FROM visits
)
SELECT hcp_id, last_visit, next_visit
FROM followed
WHERE coalesce(next_visit, (SELECT max(last_visit) FROM visits)) - last_visit > 90
