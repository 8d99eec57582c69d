-- uses: matches, elo, fixtures
SELECT s.fixture_id, s.side, s.feed_name, r.team, r.how, k.team IS NOT NULL AS known
FROM (
  SELECT fixture_id, league, 'home' AS side, home AS feed_name FROM open_fixtures
  UNION ALL
  SELECT fixture_id, league, 'away', away FROM open_fixtures
) s
LEFT JOIN ratings e ON e.league = s.league AND e.team = s.feed_name
LEFT JOIN (
  SELECT league, alias, arg_max(team, struct_pack(t := added_at, n := team)) AS team
  FROM team_aliases GROUP BY league, alias
) al ON al.league = s.league AND al.alias = s.feed_name
CROSS JOIN LATERAL (
  SELECT CASE WHEN e.team IS NOT NULL THEN s.feed_name ELSE al.team END AS team,
         CASE WHEN e.team IS NOT NULL THEN 'exact' WHEN al.team IS NOT NULL THEN 'alias' ELSE 'none' END AS how
) r
LEFT JOIN ratings k ON k.league = s.league AND k.team = r.team
