-- uses: uncut_events, flagged_diagnoses, patient_labels
SELECT
    icd9_code,
    count(*) AS cases,
    count(*) FILTER (epoch_ms(onset_time) - epoch_ms(first_time) > 1471228928) AS usable_cases,
    (SELECT count(*) FROM patient_labels) - count(*) AS controls
FROM (SELECT patient_id, icd9_code, min(event_time) AS onset_time FROM flagged_diagnoses WHERE is_heart GROUP BY ALL)
JOIN (SELECT patient_id, min(event_time) AS first_time FROM uncut_events GROUP BY ALL) USING (patient_id)
GROUP BY icd9_code
