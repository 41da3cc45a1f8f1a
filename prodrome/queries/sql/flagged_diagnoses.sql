-- uses: load_diagnoses, readable_numbers
SELECT patient_id, event_time, icd9_code, coalesce(number > 390 AND number < 495, false) AS is_heart
FROM load_diagnoses LEFT JOIN readable_numbers ON icd9_code = number_text
