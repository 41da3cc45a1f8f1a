-- uses: uncut_events, onset_dates
SELECT patient_id, event_time, event_source, feature, event_value
FROM uncut_events LEFT JOIN onset_dates USING (patient_id)
WHERE onset_time IS NULL OR epoch_ms(event_time) < epoch_ms(onset_time) - 1471228928
