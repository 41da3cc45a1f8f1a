-- uses: valid_dates, readable_numbers
SELECT
    patient_id,
    event_time,
    coalesce(lab_name, '') AS lab_name,
    coalesce(loinc_code, '') AS loinc_code,
    coalesce(number, 0) AS lab_value
FROM lab_results JOIN valid_dates USING (date_text) LEFT JOIN readable_numbers ON value_text = number_text
WHERE patient_id <> ''
