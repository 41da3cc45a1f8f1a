-- uses: event_sources, uncut_events, history_events
SELECT
    event_source,
    (SELECT count(*) FROM uncut_events e WHERE e.event_source = s.event_source) AS loaded_rows,
    (SELECT count(DISTINCT patient_id) FROM uncut_events e WHERE e.event_source = s.event_source) AS loaded_patients,
    (SELECT count(*) FROM history_events e WHERE e.event_source = s.event_source) AS kept_rows,
    (SELECT count(DISTINCT patient_id) FROM history_events e WHERE e.event_source = s.event_source) AS kept_patients
FROM event_sources s
