-- uses: score_mean_margin
SELECT * FROM score_mean_margin
