-- uses: uncut_events, onset_dates
SELECT
    gap_ms,
    (SELECT count(*) FROM onset_dates) AS cases,
    count(DISTINCT patient_id) AS cases_with_history,
    count(patient_id) AS kept_events,
    count(DISTINCT (patient_id, event_source, feature)) FILTER (patient_id IS NOT NULL) AS feature_rows
FROM (VALUES (0), (1471228928), (31536000000)) AS gaps (gap_ms)
LEFT JOIN (SELECT * FROM uncut_events JOIN onset_dates USING (patient_id))
    ON epoch_ms(onset_time) - epoch_ms(event_time) > gap_ms
GROUP BY gap_ms
