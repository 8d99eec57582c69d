-- uses: matches, elo, fixtures
SELECT f.fixture_id, f.league, f.home, f.away, coalesce(h.elo, 1500e0) AS home_elo, coalesce(a.elo, 1500e0) AS away_elo,
       h.team IS NULL AS home_default, a.team IS NULL AS away_default
FROM open_fixtures f
LEFT JOIN ratings h ON h.league = f.league AND h.team = f.home
LEFT JOIN ratings a ON a.league = f.league AND a.team = f.away
