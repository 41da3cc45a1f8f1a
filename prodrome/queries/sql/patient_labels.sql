-- uses: load_diagnoses
SELECT patient_id, max(if(icd9_code = '428.0', 1, 0)) AS label FROM load_diagnoses GROUP BY ALL
