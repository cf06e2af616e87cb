-- The doctor master with each specialty and territory in its most frequent spelling.
WITH trimmed AS (
    SELECT hcp_id, specialty AS old_specialty, territory AS old_territory,
           nullif(trim(specialty, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13), chr(160))), '') AS s,
           nullif(trim(territory, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13), chr(160))), '') AS t
    FROM hcps
),
specialties AS (
    SELECT lower(s) AS k, s AS usual FROM trimmed WHERE s IS NOT NULL GROUP BY s
    QUALIFY row_number() OVER (PARTITION BY lower(s) ORDER BY count(*) DESC, s) = 1
),
territories AS (
    SELECT lower(t) AS k, t AS usual FROM trimmed WHERE t IS NOT NULL GROUP BY t
    QUALIFY row_number() OVER (PARTITION BY lower(t) ORDER BY count(*) DESC, t) = 1
)
SELECT hcp_id, a.usual AS specialty, b.usual AS territory,
       a.usual IS DISTINCT FROM old_specialty OR b.usual IS DISTINCT FROM old_territory AS corrected
FROM trimmed LEFT JOIN specialties a ON a.k = lower(s) LEFT JOIN territories b ON b.k = lower(t)
