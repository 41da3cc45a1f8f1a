-- uses: valid_dates
SELECT measure, unit_text, count(*) AS readings, count(DISTINCT patient_id) AS patients
FROM (
    SELECT patient_id, date_text, 'height' AS measure, coalesce(height_unit, '') AS unit_text
    FROM vital_sign WHERE unit_text NOT IN ('cm', 'in')
    UNION ALL
    SELECT patient_id, date_text, 'weight', coalesce(weight_unit, '') AS unit_text
    FROM vital_sign WHERE unit_text NOT IN ('kg', 'lbs')
) JOIN valid_dates USING (date_text)
WHERE patient_id <> ''
GROUP BY ALL
