-- uses: matches
SELECT league, match_date, home_team, away_team,
       CASE WHEN count(home_sot) OVER wh = 5 THEN avg(home_sot) OVER wh END AS home_sot_avg,
       CASE WHEN count(away_sot) OVER wa = 5 THEN avg(away_sot) OVER wa END AS away_sot_avg
FROM matches
WINDOW wh AS (PARTITION BY league, home_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       wa AS (PARTITION BY league, away_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
