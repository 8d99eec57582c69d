-- uses: matches
SELECT league, season, CAST(row_number() OVER (PARTITION BY league, season
         ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS INT) AS position,
       team, played, won, drawn, lost, goals_for, goals_against, goal_diff, points
FROM (
  SELECT league, season, team, count(*) AS played, sum(won) AS won, sum(drawn) AS drawn, sum(lost) AS lost,
         sum(gf) AS goals_for, sum(ga) AS goals_against, sum(gf) - sum(ga) AS goal_diff,
         3 * sum(won) + sum(drawn) AS points
  FROM (
    SELECT league, season, home_team AS team, CASE WHEN result = 'H' THEN 1 ELSE 0 END AS won,
           CASE WHEN result = 'D' THEN 1 ELSE 0 END AS drawn, CASE WHEN result = 'A' THEN 1 ELSE 0 END AS lost,
           coalesce(home_goals, 0) AS gf, coalesce(away_goals, 0) AS ga
    FROM matches WHERE result IN ('H', 'D', 'A')
    UNION ALL
    SELECT league, season, away_team, CASE WHEN result = 'A' THEN 1 ELSE 0 END,
           CASE WHEN result = 'D' THEN 1 ELSE 0 END, CASE WHEN result = 'H' THEN 1 ELSE 0 END,
           coalesce(away_goals, 0), coalesce(home_goals, 0)
    FROM matches WHERE result IN ('H', 'D', 'A')
  )
  GROUP BY league, season, team
)
