SELECT
    file_path,
    record_no,
    regexp_replace(string_agg(line_text, '' ORDER BY line_no), '[\s\v]', '', 'g') AS record_text
FROM (
    SELECT *, count(*) FILTER (starts_with(line_text, 'Exact')) OVER file_so_far AS record_no
    FROM encounter_export_lines
    WINDOW file_so_far AS (PARTITION BY file_path ORDER BY line_no)
)
GROUP BY file_path, record_no
