-- The four kinds of events, and how the names of the exports that feed them begin.
SELECT * FROM (
    VALUES ('diagnosis', 'encounter'), ('lab', 'lab'), ('medication', 'medication'), ('vital', 'vital')
) AS sources (event_source, export_prefix)
