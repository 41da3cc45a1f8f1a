-- uses: uncut_events, history_events, patient_labels
SELECT
    patient_id,
    CASE
        WHEN label IS NULL THEN 'no_diagnosis'
        WHEN kept IS NULL THEN 'history_cut_away'
        WHEN label = 1 THEN 'case'
        ELSE 'control'
    END AS outcome,
    loaded_events,
    coalesce(kept, 0) AS kept_events
FROM (SELECT patient_id, count(*) AS loaded_events FROM uncut_events GROUP BY ALL)
LEFT JOIN (SELECT patient_id, count(*) AS kept FROM history_events GROUP BY ALL) USING (patient_id)
LEFT JOIN patient_labels USING (patient_id)
