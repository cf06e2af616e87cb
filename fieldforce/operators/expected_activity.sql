-- Expected calls and prescription baseline per doctor.
WITH m AS (SELECT max(patient_volume_monthly) AS v FROM hcps),
s AS (SELECT hcp_id,
       CASE WHEN patient_volume_monthly IS NULL OR hospital_affiliated IS NULL OR years_in_practice IS NULL OR m.v IS NULL OR m.v = 0 THEN NULL
            ELSE least(greatest(patient_volume_monthly::DOUBLE / m.v::DOUBLE * 50.0 + hospital_affiliated::DOUBLE * 15.0
                                + years_in_practice::DOUBLE / 35.0 * 20.0, 0.0), 100.0) END AS score
      FROM hcps, m),
c AS (SELECT hcp_id, count(DISTINCT call_id) AS n FROM calls GROUP BY hcp_id)
SELECT s.hcp_id, s.score AS rx_potential_score, coalesce(c.n, 0)::BIGINT AS actual_calls,
       2.0 + s.score / 20.0 AS expected_calls, s.score * 1.5 + coalesce(c.n, 0) * 3.0 AS baseline_rx_yearly,
       (s.score * 1.5 + coalesce(c.n, 0) * 3.0) / 12.0 AS baseline_rx_monthly
FROM s LEFT JOIN c ON s.hcp_id = c.hcp_id
