-- uses: load_encounters
SELECT
    encounter_id,
    CASE
        WHEN visits IS NULL THEN 'no_visit'
        WHEN codes IS NULL THEN 'no_code'
        WHEN people > 1 THEN 'several_patients'
        WHEN visits > 1 THEN 'repeated_visit'
    END AS finding,
    coalesce(visits, 0) AS visit_rows,
    coalesce(codes, 0) AS code_rows,
    coalesce(people, 0) AS patients
FROM (SELECT encounter_id, count(*) AS visits, count(DISTINCT patient_id) AS people FROM load_encounters GROUP BY ALL)
FULL JOIN (SELECT encounter_id, count(*) AS codes FROM encounter_dx WHERE encounter_id <> '' GROUP BY ALL)
    USING (encounter_id)
WHERE finding IS NOT NULL
