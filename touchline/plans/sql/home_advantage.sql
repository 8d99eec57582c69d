-- uses: matches
SELECT league, season, count(*) FILTER (WHERE result IN ('H', 'D', 'A')) AS matches,
       count(*) FILTER (WHERE result = 'H') / count(*) FILTER (WHERE result IN ('H', 'D', 'A')) AS home_win_share,
       count(*) FILTER (WHERE result = 'D') / count(*) FILTER (WHERE result IN ('H', 'D', 'A')) AS draw_share,
       count(*) FILTER (WHERE result = 'A') / count(*) FILTER (WHERE result IN ('H', 'D', 'A')) AS away_win_share,
       avg(CAST(home_goals - away_goals AS DOUBLE)) AS mean_goal_diff
FROM matches
GROUP BY league, season
HAVING count(*) FILTER (WHERE result IN ('H', 'D', 'A')) > 0
