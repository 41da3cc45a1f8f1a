-- uses: onset_dates
SELECT * FROM onset_dates
