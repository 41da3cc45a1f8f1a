-- uses: patient_labels
SELECT tool, patient_id, score, label, (score > 0.5)::int AS prediction
FROM screening_scores JOIN patient_labels USING (patient_id)
WHERE score BETWEEN 0 AND 1
