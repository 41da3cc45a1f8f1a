-- uses: screening_pairs
SELECT
    tool,
    count(*) AS pairs,
    avg((prediction = label)::int) AS accuracy,
    avg((prediction <> label)::int) AS error_rate,
    avg(prediction) FILTER (label = 1) AS tpr,
    avg(prediction) FILTER (label = 0) AS fpr,
    (tpr + 1 - fpr) / 2 AS auroc
FROM screening_pairs
GROUP BY tool
