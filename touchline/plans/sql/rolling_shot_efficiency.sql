-- uses: matches
SELECT league, match_date, home_team, away_team,
       hg / CASE WHEN hs = 0 THEN 1e0 ELSE hs END AS home_shot_eff,
       ag / CASE WHEN aws = 0 THEN 1e0 ELSE aws END AS away_shot_eff
FROM (
  SELECT league, match_date, home_team, away_team,
         CASE WHEN count(home_goals) OVER wh = 10 THEN avg(home_goals) OVER wh END AS hg,
         CASE WHEN count(home_shots) OVER wh = 10 THEN avg(home_shots) OVER wh END AS hs,
         CASE WHEN count(away_goals) OVER wa = 10 THEN avg(away_goals) OVER wa END AS ag,
         CASE WHEN count(away_shots) OVER wa = 10 THEN avg(away_shots) OVER wa END AS aws
  FROM matches
  WINDOW wh AS (PARTITION BY league, home_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
         wa AS (PARTITION BY league, away_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
