-- uses: bag_margins
SELECT patient_id, avg(bag_probability) AS probability, (probability > 0.5)::int AS prediction
FROM bag_margins
GROUP BY patient_id
