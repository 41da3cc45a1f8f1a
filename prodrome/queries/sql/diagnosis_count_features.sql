-- uses: load_diagnoses
SELECT patient_id, icd9_code AS feature, count(*)::double AS feature_value FROM load_diagnoses GROUP BY ALL
