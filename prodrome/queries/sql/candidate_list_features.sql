-- uses: patient_features
SELECT list_name, f.*
FROM (SELECT DISTINCT list_name FROM candidate_features) l, patient_features f
WHERE event_source = 'vital'
    OR NOT EXISTS (FROM candidate_features c WHERE c.list_name = l.list_name AND c.event_source = f.event_source)
    OR EXISTS (
        FROM candidate_features c
        WHERE c.list_name = l.list_name AND c.event_source = f.event_source AND c.feature = f.feature
    )
