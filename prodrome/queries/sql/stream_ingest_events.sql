-- uses: uncut_events
SELECT
    event_source,
    strftime(event_time, '%Y-%m') AS event_month,
    count(*) AS event_count,
    count(DISTINCT patient_id) AS patients,
    sum(event_value) AS value_sum
FROM uncut_events
WHERE event_source <> 'diagnosis'
GROUP BY ALL
