-- uses: matches
SELECT league, match_date, home_team, away_team,
       row_number() OVER (PARTITION BY league ORDER BY match_date, home_team, away_team) AS seq
FROM matches
