-- Prescribing-potential score per doctor.
WITH m AS (SELECT max(patient_volume_monthly) AS v FROM hcps)
SELECT hcp_id,
       CASE WHEN patient_volume_monthly IS NULL OR hospital_affiliated IS NULL OR years_in_practice IS NULL OR m.v IS NULL OR m.v = 0 THEN NULL
            ELSE least(greatest(patient_volume_monthly::DOUBLE / m.v::DOUBLE * 50.0 + hospital_affiliated::DOUBLE * 15.0
                                + years_in_practice::DOUBLE / 35.0 * 20.0, 0.0), 100.0) END AS rx_potential_score
FROM hcps, m
