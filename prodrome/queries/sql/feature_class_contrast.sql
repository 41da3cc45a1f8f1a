-- uses: patient_features, labelled_dataset
SELECT
    event_source,
    feature,
    count(*) FILTER (label = 1) AS cases_with,
    count(*) FILTER (label = 0) AS controls_with,
    cases_with / (SELECT nullif(count(*), 0) FROM labelled_dataset WHERE label = 1) AS case_share,
    controls_with / (SELECT nullif(count(*), 0) FROM labelled_dataset WHERE label = 0) AS control_share,
    avg(feature_value) FILTER (label = 1) AS case_mean,
    avg(feature_value) FILTER (label = 0) AS control_mean
FROM patient_features JOIN labelled_dataset USING (patient_id)
GROUP BY event_source, feature
