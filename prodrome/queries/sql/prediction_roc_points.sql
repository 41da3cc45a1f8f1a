-- uses: screening_pairs
WITH inner_points AS (
    SELECT
        tool,
        row_number() OVER downwards AS point_no,
        prediction::double AS threshold,
        sum(sum(1 - label)) OVER downwards / sum(sum(1 - label)) OVER (PARTITION BY tool) AS fpr,
        sum(sum(label)) OVER downwards / sum(sum(label)) OVER (PARTITION BY tool) AS tpr
    FROM screening_pairs
    WHERE tool IN (SELECT tool FROM screening_pairs GROUP BY tool HAVING count(DISTINCT label) = 2)
    GROUP BY tool, prediction
    WINDOW downwards AS (PARTITION BY tool ORDER BY prediction DESC)
)
SELECT * FROM inner_points
UNION ALL SELECT DISTINCT tool, 0, NULL, 0, 0 FROM inner_points
UNION ALL SELECT tool, max(point_no) + 1, NULL, 1, 1 FROM inner_points GROUP BY tool
