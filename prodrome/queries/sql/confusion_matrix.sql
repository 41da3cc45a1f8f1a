-- uses: screening_pairs
SELECT
    tool,
    truth AS label,
    count(*) FILTER (p.label = truth AND prediction = 0) AS predicted_0,
    count(*) FILTER (p.label = truth AND prediction = 1) AS predicted_1
FROM screening_pairs p, (VALUES (0), (1)) AS truths (truth)
GROUP BY tool, truth
