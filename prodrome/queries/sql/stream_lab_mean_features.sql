-- uses: load_lab_results
SELECT patient_id, lab_name AS feature, count(*) AS results, avg(lab_value) AS feature_value
FROM load_lab_results
GROUP BY ALL
