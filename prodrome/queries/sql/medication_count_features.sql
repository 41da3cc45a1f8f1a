-- uses: load_medications
SELECT patient_id, medicine AS feature, count(*)::double AS feature_value FROM load_medications GROUP BY ALL
