-- uses: flagged_diagnoses
SELECT patient_id, count(*) AS diagnoses, count(*) FILTER (is_heart) AS heart_diagnoses
FROM flagged_diagnoses
GROUP BY ALL
