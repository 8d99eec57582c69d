-- uses: matches, elo, features
SELECT * FROM basic
