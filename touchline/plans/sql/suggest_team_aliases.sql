-- uses: matches, elo, fixtures, names
SELECT league, name, CAST(rank AS INT) AS rank, team, score, matches FROM (
  SELECT *, row_number() OVER (PARTITION BY league, name ORDER BY score DESC, matches DESC, team) AS rank FROM (
    SELECT u.league, u.name, t.team, t.matches,
           len(list_intersect(u.pieces, t.pieces)) / least(len(u.pieces), len(t.pieces)) AS score
    FROM (
      SELECT league, name, list_distinct([substr(lower(name), i, 3) FOR i IN range(1, greatest(length(name) - 2, 1) + 1)]) AS pieces
      FROM resolved WHERE team IS NULL
    ) u
    JOIN (
      SELECT league, team, count(*) AS matches,
             list_distinct([substr(lower(team), i, 3) FOR i IN range(1, greatest(length(team) - 2, 1) + 1)]) AS pieces
      FROM (SELECT league, home_team AS team FROM matches UNION ALL SELECT league, away_team FROM matches)
      GROUP BY league, team
    ) t ON t.league = u.league
  ) WHERE score > 0
) WHERE rank <= 3
