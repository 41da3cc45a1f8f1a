-- uses: valid_dates
SELECT patient_id, event_time, coalesce(medicine, '') AS medicine
FROM medication_fulfillment JOIN valid_dates USING (date_text)
WHERE patient_id <> ''
