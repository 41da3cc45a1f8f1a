-- uses: patient_features
WITH model_features AS (
    SELECT event_source, feature, (row_number() OVER (ORDER BY event_source, feature) - 1)::int AS number
    FROM (SELECT DISTINCT event_source, feature FROM bag_weights WHERE event_source <> 'intercept')
)
SELECT
    patient_id,
    (SELECT count(*)::int FROM model_features) AS vector_size,
    coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS feature_indices,
    coalesce(list(feature_value ORDER BY number) FILTER (number IS NOT NULL), []) AS feature_values,
    count(*) - count(number) AS unknown_features
FROM patient_features LEFT JOIN model_features USING (event_source, feature)
GROUP BY patient_id
