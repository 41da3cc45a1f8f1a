-- uses: patient_features, feature_dictionary
SELECT
    patient_id,
    (SELECT count(*)::int FROM feature_dictionary) AS vector_size,
    list(feature_index ORDER BY feature_index) AS feature_indices,
    list(feature_value ORDER BY feature_index) AS feature_values
FROM patient_features JOIN feature_dictionary USING (event_source, feature)
GROUP BY patient_id
