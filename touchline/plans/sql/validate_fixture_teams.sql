-- uses: matches, elo, fixtures
SELECT f.fixture_id, f.league, f.home, f.away, h.team IS NOT NULL AND a.team IS NOT NULL AS known,
       CASE WHEN h.team IS NULL AND a.team IS NULL THEN 'both' WHEN h.team IS NULL THEN 'home'
            WHEN a.team IS NULL THEN 'away' END AS missing
FROM open_fixtures f
LEFT JOIN ratings h ON h.league = f.league AND h.team = f.home
LEFT JOIN ratings a ON a.league = f.league AND a.team = f.away
