-- uses: screening_pairs, onset_dates
SELECT tool, patient_id, score, if(label = 1, 'false_negative', 'false_positive') AS mistake, onset_time
FROM screening_pairs LEFT JOIN onset_dates USING (patient_id)
WHERE prediction <> label
