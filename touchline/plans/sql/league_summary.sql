-- uses: matches
SELECT m.league, count(*) AS matches, count(DISTINCT home_team) AS home_teams, t.teams,
       count(DISTINCT season) AS seasons, min(match_date) AS first_date, max(match_date) AS last_date
FROM matches m
JOIN (
  SELECT league, count(DISTINCT team) AS teams
  FROM (SELECT league, home_team AS team FROM matches UNION ALL SELECT league, away_team FROM matches)
  GROUP BY league
) t ON m.league = t.league
GROUP BY m.league, t.teams
