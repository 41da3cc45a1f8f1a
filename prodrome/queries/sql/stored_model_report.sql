-- uses: patient_labels, score_mean_margin, score_mean_probability, score_majority_vote, score_forest_vote
SELECT
    model,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    avg((prediction = label)::int) AS accuracy,
    avg(prediction) FILTER (label = 1) AS tpr,
    avg(prediction) FILTER (label = 0) AS fpr,
    (tpr + 1 - fpr) / 2 AS auroc
FROM (
    SELECT 'by_margin' AS model, patient_id, prediction FROM score_mean_margin
    UNION ALL SELECT 'by_probability', patient_id, prediction FROM score_mean_probability
    UNION ALL SELECT 'by_vote', patient_id, prediction FROM score_majority_vote
    UNION ALL SELECT 'forest', patient_id, prediction FROM score_forest_vote
) JOIN patient_labels USING (patient_id)
GROUP BY model
