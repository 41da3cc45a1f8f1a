-- Every text of the exports that is a finite decimal number, with its value.
SELECT number_text, try_cast(trim(number_text, E' \t\n\r\f' || chr(11)) AS double) AS number
FROM (
    SELECT value_text AS number_text FROM lab_results
    UNION SELECT icd9_code FROM encounter_dx
    UNION SELECT unnest([height, weight, systolic_bp, diastolic_bp, pulse, respiration, temperature]) FROM vital_sign
)
WHERE regexp_full_match(number_text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*') AND isfinite(number)
