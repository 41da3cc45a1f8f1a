-- uses: labelled_dataset, score_mean_margin, score_mean_probability, score_majority_vote
SELECT
    label,
    m.prediction AS by_margin,
    p.prediction AS by_probability,
    v.prediction AS by_vote,
    count(*) AS patients
FROM labelled_dataset
JOIN score_mean_margin m USING (patient_id)
JOIN score_mean_probability p USING (patient_id)
JOIN score_majority_vote v USING (patient_id)
GROUP BY ALL
