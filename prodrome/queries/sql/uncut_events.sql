-- uses: load_diagnoses, load_lab_results, load_medications, load_vital_signs
SELECT patient_id, event_time, 'diagnosis' AS event_source, icd9_code AS feature, 1e0 AS event_value FROM load_diagnoses
UNION ALL SELECT patient_id, event_time, 'lab', lab_name, lab_value FROM load_lab_results
UNION ALL SELECT patient_id, event_time, 'medication', medicine, 1 FROM load_medications
UNION ALL SELECT patient_id, event_time, 'vital', 'BMI', bmi FROM load_vital_signs
