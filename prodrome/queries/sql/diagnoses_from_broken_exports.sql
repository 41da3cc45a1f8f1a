-- uses: repair_encounter_exports
SELECT visit AS encounter_id, patient_id, event_time, coalesce(icd9_code, '') AS icd9_code
FROM (
    SELECT
        fields[2] AS visit,
        fields[3] AS patient_id,
        fields[if(contains(file_path, 'outpatient'), 6, 7)] AS date_text,
        try_cast(date_text AS timestamptz) AT TIME ZONE 'UTC' AS event_time
    FROM (
        SELECT file_path, [
            regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(',' || record_text, ',((?:[^,"]|"[^"]*"?)*)', 1)
        ] AS fields
        FROM repair_encounter_exports
        WHERE record_no > 0
    )
) JOIN encounter_dx ON visit = encounter_dx.encounter_id
WHERE visit <> '' AND patient_id <> '' AND event_time IS NOT NULL AND date_text >= '0001'
    AND regexp_full_match(date_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d(:?[0-5]\d)?)')
    AND replace(date_text[21:], ':', '') <= '1800'
