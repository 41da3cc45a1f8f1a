-- uses: event_sources, patient_features
SELECT
    event_source,
    count(feature) AS feature_rows,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT feature) AS features,
    count(DISTINCT feature) FILTER (sources > 1) AS shared_names
FROM event_sources
LEFT JOIN patient_features USING (event_source)
LEFT JOIN (SELECT feature, count(DISTINCT event_source) AS sources FROM patient_features GROUP BY ALL) USING (feature)
GROUP BY event_source
