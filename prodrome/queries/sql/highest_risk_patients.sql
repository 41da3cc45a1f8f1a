-- uses: patient_labels, score_mean_margin
SELECT
    patient_id,
    (row_number() OVER (ORDER BY round(margin, 6) DESC, patient_id))::int AS risk_rank,
    margin,
    probability
FROM score_mean_margin JOIN patient_labels USING (patient_id)
WHERE label = 0
QUALIFY risk_rank <= 100
