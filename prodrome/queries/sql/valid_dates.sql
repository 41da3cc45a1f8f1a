-- Every valid date text of the exports, with the instant that it names in UTC.
SELECT date_text, local_time - to_minutes(direction * (60 * hours + minutes)) AS event_time
FROM (
    SELECT
        date_text,
        try_cast(left(date_text, 19) AS timestamp) AS local_time,
        if(date_text[20] = '-', -1, 1) AS direction,
        coalesce(try_cast(date_text[21:22] AS int), 0) AS hours,
        if(length(date_text) > 22, try_cast(right(date_text, 2) AS int), 0) AS minutes
    FROM (
        SELECT date_text FROM encounter
        UNION SELECT date_text FROM encounter_outpatient
        UNION SELECT date_text FROM lab_results
        UNION SELECT date_text FROM medication_fulfillment
        UNION SELECT date_text FROM vital_sign
    )
    WHERE regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d(:?\d\d)?)')
)
WHERE strftime(local_time, '%Y-%m-%dT%H:%M:%S') = left(date_text, 19)
    AND year(local_time) > 0 AND minutes < 60 AND 60 * hours + minutes <= 18 * 60
