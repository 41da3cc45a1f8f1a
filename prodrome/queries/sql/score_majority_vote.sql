-- uses: bag_margins
SELECT
    patient_id,
    (count(*) FILTER (bag_probability > 0.5))::int AS votes,
    count(*)::int AS bags,
    (votes > bags / 2)::int AS prediction
FROM bag_margins
GROUP BY patient_id
