-- uses: screening_pairs
SELECT
    tool,
    step::int AS threshold_percent,
    count(*) FILTER (label = 0 AND score <= step / 100) AS tn,
    count(*) FILTER (label = 0 AND score > step / 100) AS fp,
    count(*) FILTER (label = 1 AND score <= step / 100) AS fn,
    count(*) FILTER (label = 1 AND score > step / 100) AS tp
FROM screening_pairs, generate_series(0, 100, 5) AS steps (step)
GROUP BY tool, step
