-- uses: valid_dates
SELECT encounter_id, patient_id, event_time, setting
FROM (
    SELECT encounter_id, patient_id, date_text, 'inpatient' AS setting FROM encounter
    UNION ALL SELECT encounter_id, patient_id, date_text, 'outpatient' FROM encounter_outpatient
) JOIN valid_dates USING (date_text)
WHERE encounter_id <> '' AND patient_id <> ''
