-- uses: valid_dates, readable_numbers
SELECT
    coalesce(lab_name, '') AS lab_name,
    count(*) AS results,
    count(*) - count(number) AS unreadable,
    avg(coalesce(number, 0)) AS mean_with_zeros,
    avg(number) AS mean_readable
FROM lab_results JOIN valid_dates USING (date_text) LEFT JOIN readable_numbers ON value_text = number_text
WHERE patient_id <> ''
GROUP BY ALL
