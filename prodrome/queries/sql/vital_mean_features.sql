-- uses: load_vital_signs
SELECT
    patient_id,
    count(*) AS readings,
    avg(bmi) AS bmi,
    avg(height_m) AS height_m,
    avg(weight_kg) AS weight_kg,
    avg(systolic_bp) AS systolic_bp,
    avg(diastolic_bp) AS diastolic_bp,
    avg(pulse) AS pulse,
    avg(respiration) AS respiration
FROM load_vital_signs
GROUP BY patient_id
