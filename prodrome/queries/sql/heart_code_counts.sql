-- uses: flagged_diagnoses
SELECT icd9_code, count(*) AS diagnoses FROM flagged_diagnoses WHERE is_heart GROUP BY ALL
