-- uses: patient_features
SELECT event_source, feature, (row_number() OVER (ORDER BY event_source, feature) - 1)::int AS feature_index
FROM (SELECT DISTINCT event_source, feature FROM patient_features)
