-- uses: patient_features
-- The margin and the probability that every bag gives every patient.
WITH terms AS (
    SELECT patient_id, bag_id, feature_value * weight AS term
    FROM patient_features JOIN bag_weights USING (event_source, feature)
    WHERE isfinite(weight)
    UNION ALL
    SELECT patient_id, bag_id, intercept
    FROM (SELECT DISTINCT patient_id FROM patient_features), (
        SELECT bag_id, sum(if(event_source = 'intercept' AND isfinite(weight), weight, 0)) AS intercept
        FROM bag_weights
        GROUP BY bag_id
    )
)
SELECT patient_id, sum(term) AS bag_margin, 1 / (1 + exp(-bag_margin)) AS bag_probability
FROM terms
GROUP BY patient_id, bag_id
