-- uses: matches
SELECT * FROM season_rows
