-- uses: matches
SELECT league, match_date, home_team, away_team,
       CASE WHEN count(home_corners) OVER wh = 10 THEN avg(home_corners) OVER wh END AS home_corners_avg,
       CASE WHEN count(away_corners) OVER wa = 10 THEN avg(away_corners) OVER wa END AS away_corners_avg
FROM matches
WINDOW wh AS (PARTITION BY league, home_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
       wa AS (PARTITION BY league, away_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
