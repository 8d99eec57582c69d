-- uses: matches, elo, features
SELECT league, match_date, home_team, away_team,
       CASE WHEN row_number() OVER (PARTITION BY league ORDER BY match_date, home_team, away_team)
                 <= floor(count(*) OVER (PARTITION BY league) * 0.8) THEN 'train' ELSE 'test' END AS split
FROM basic
