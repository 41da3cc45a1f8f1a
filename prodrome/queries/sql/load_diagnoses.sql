-- uses: load_encounters
SELECT patient_id, event_time, coalesce(icd9_code, '') AS icd9_code
FROM load_encounters JOIN encounter_dx USING (encounter_id)
