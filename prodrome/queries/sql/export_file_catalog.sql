SELECT
    file_path,
    coalesce(
        nullif(regexp_extract(file_path, '(\w+)\.csv$', 1), ''),
        nullif(regexp_extract(file_path, '\w+$'), ''),
        file_path
    ) AS table_name,
    count(*) AS line_count,
    count(*) FILTER (is_start) AS record_count,
    count(*) FILTER (is_start AND NOT next_is_start) AS broken_records
FROM (
    SELECT
        file_path,
        starts_with(line_text, 'Exact') AS is_start,
        lead(is_start) OVER (PARTITION BY file_path ORDER BY line_no) AS next_is_start
    FROM encounter_export_lines
)
GROUP BY ALL
