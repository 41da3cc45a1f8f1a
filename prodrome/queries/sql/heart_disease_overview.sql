-- uses: flagged_diagnoses
SELECT
    count(*) AS diagnosis_rows,
    count(*) FILTER (is_heart) AS heart_rows,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT patient_id) FILTER (is_heart) AS heart_patients,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM flagged_diagnoses
