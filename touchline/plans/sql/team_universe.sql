-- uses: matches
SELECT league, team, count(*) FILTER (WHERE venue = 'home') AS home_matches,
       count(*) FILTER (WHERE venue = 'away') AS away_matches,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM (
  SELECT league, home_team AS team, 'home' AS venue, match_date FROM matches
  UNION ALL
  SELECT league, away_team, 'away', match_date FROM matches
)
GROUP BY league, team
