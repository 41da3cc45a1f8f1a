-- uses: load_diagnoses
SELECT patient_id, min(event_time) AS onset_time FROM load_diagnoses WHERE icd9_code = '428.0' GROUP BY ALL
