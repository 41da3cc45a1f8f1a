-- uses: bag_margins
SELECT
    patient_id,
    avg(bag_margin) AS margin,
    1 / (1 + exp(-margin)) AS probability,
    (probability > 0.5)::int AS prediction
FROM bag_margins
GROUP BY patient_id
