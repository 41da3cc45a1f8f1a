-- uses: event_sources, uncut_events, rejected_rows
SELECT
    event_source,
    count(patient_id) AS loaded_rows,
    (SELECT count(*) FROM rejected_rows WHERE starts_with(table_name, export_prefix)) AS rejected,
    count(DISTINCT patient_id) AS patients,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM event_sources LEFT JOIN uncut_events USING (event_source)
GROUP BY event_source, export_prefix
