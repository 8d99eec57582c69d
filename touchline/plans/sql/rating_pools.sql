-- uses: matches
SELECT league, pool, count(DISTINCT team) AS teams, count(DISTINCT key) AS matches
FROM (
  WITH RECURSIVE edges AS (
    SELECT DISTINCT league, home_team AS a, away_team AS b FROM matches
    UNION SELECT DISTINCT league, away_team, home_team FROM matches
  ), reach(league, team, node) AS (
    SELECT DISTINCT league, a, a FROM edges
    UNION
    SELECT r.league, r.team, e.b FROM reach r JOIN edges e ON e.league = r.league AND e.a = r.node
  ), labels AS (
    SELECT league, team, min(node) AS pool FROM reach GROUP BY league, team
  )
  SELECT l.league, l.pool, l.team, concat_ws(chr(31), CAST(m.match_date AS VARCHAR), m.home_team, m.away_team) AS key
  FROM labels l JOIN matches m ON m.league = l.league AND (m.home_team = l.team OR m.away_team = l.team)
)
GROUP BY league, pool
