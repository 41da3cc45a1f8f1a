-- uses: history_events
SELECT
    patient_id,
    event_source,
    feature,
    if(event_source IN ('lab', 'vital'), avg(event_value), count(*)) AS feature_value
FROM history_events
GROUP BY patient_id, event_source, feature
