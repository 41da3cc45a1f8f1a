-- uses: history_events
SELECT
    patient_id,
    event_source,
    feature,
    if(event_source IN ('lab', 'vital'), avg(event_value), count(*)) AS feature_value
FROM (
    SELECT * FROM history_events
    QUALIFY event_time >= max(event_time) OVER (PARTITION BY patient_id) - INTERVAL 1825 DAY
)
GROUP BY patient_id, event_source, feature
