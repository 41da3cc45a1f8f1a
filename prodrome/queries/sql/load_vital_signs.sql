-- uses: valid_dates, readable_numbers
SELECT *, if(height_m <> 0 AND isfinite(weight_kg / (height_m * height_m)), weight_kg / (height_m * height_m), 0) AS bmi
FROM (
    SELECT
        patient_id,
        event_time,
        coalesce(h.number / CASE height_unit WHEN 'cm' THEN 100e0 WHEN 'in' THEN 39.370e0 END, 0) AS height_m,
        coalesce(w.number / CASE weight_unit WHEN 'kg' THEN 1e0 WHEN 'lbs' THEN 2.20462262185e0 END, 0) AS weight_kg,
        coalesce(s.number, 0) AS systolic_bp,
        coalesce(d.number, 0) AS diastolic_bp,
        coalesce(p.number, 0) AS pulse,
        coalesce(r.number, 0) AS respiration,
        coalesce(t.number, 0) AS temperature
    FROM vital_sign v
    JOIN valid_dates USING (date_text)
    LEFT JOIN readable_numbers h ON h.number_text = v.height
    LEFT JOIN readable_numbers w ON w.number_text = v.weight
    LEFT JOIN readable_numbers s ON s.number_text = v.systolic_bp
    LEFT JOIN readable_numbers d ON d.number_text = v.diastolic_bp
    LEFT JOIN readable_numbers p ON p.number_text = v.pulse
    LEFT JOIN readable_numbers r ON r.number_text = v.respiration
    LEFT JOIN readable_numbers t ON t.number_text = v.temperature
    WHERE patient_id <> ''
)
