-- uses: valid_dates
-- In the inner rows, null stands for a column that the export lacks.
SELECT
    table_name,
    CASE
        WHEN visit = '' THEN 'missing_encounter_id'
        WHEN patient = '' THEN 'missing_patient_id'
        WHEN dated IS NOT NULL AND event_time IS NULL THEN 'invalid_date'
    END AS reason,
    coalesce(visit, '') AS encounter_id,
    coalesce(patient, '') AS patient_id,
    coalesce(dated, '') AS date_text
FROM (
    SELECT 'encounter', concat(encounter_id), concat(patient_id), concat(date_text) FROM encounter
    UNION ALL SELECT 'encounter_outpatient', concat(encounter_id), concat(patient_id), concat(date_text)
        FROM encounter_outpatient
    UNION ALL SELECT 'encounter_dx', concat(encounter_id), NULL, NULL FROM encounter_dx
    UNION ALL SELECT 'lab_results', NULL, concat(patient_id), concat(date_text) FROM lab_results
    UNION ALL SELECT 'medication_fulfillment', NULL, concat(patient_id), concat(date_text) FROM medication_fulfillment
    UNION ALL SELECT 'vital_sign', NULL, concat(patient_id), concat(date_text) FROM vital_sign
) AS fields (table_name, visit, patient, dated)
LEFT JOIN valid_dates ON dated = valid_dates.date_text
WHERE reason IS NOT NULL
