-- uses: matches
SELECT league, match_date, home_team, away_team,
       CASE WHEN count(btts) OVER wh = 10 THEN avg(btts) OVER wh END AS home_btts_rate,
       CASE WHEN count(btts) OVER wa = 10 THEN avg(btts) OVER wa END AS away_btts_rate
FROM (SELECT *, CASE WHEN home_goals > 0 AND away_goals > 0 THEN 1 ELSE 0 END AS btts FROM matches)
WINDOW wh AS (PARTITION BY league, home_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
       wa AS (PARTITION BY league, away_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
