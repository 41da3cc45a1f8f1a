-- uses: flagged_diagnoses
SELECT strftime(event_time, '%Y-%m') AS event_month, icd9_code, count(*) AS diagnoses
FROM flagged_diagnoses
WHERE is_heart
GROUP BY ALL
