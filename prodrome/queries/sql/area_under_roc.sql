-- uses: screening_pairs
-- The Mann-Whitney statistic, from the mid-ranks of the positives.
SELECT
    tool,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auroc
FROM (
    SELECT tool, label, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM screening_pairs
    WINDOW upwards AS (PARTITION BY tool ORDER BY score)
)
GROUP BY tool
