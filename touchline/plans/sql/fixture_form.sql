-- uses: matches, elo, fixtures, features
SELECT f.fixture_id, f.league, f.home, f.away,
       coalesce(h.goals, 1.3e0) AS home_goals, coalesce(h.corners, 4.8e0) AS home_corners,
       coalesce(h.eff, 1e-1) AS home_eff, coalesce(h.btts, 5.2e-1) AS home_btts,
       coalesce(a.goals, 1.3e0) AS away_goals, coalesce(a.corners, 4.8e0) AS away_corners,
       coalesce(a.eff, 1e-1) AS away_eff, coalesce(a.btts, 5.2e-1) AS away_btts,
       h.team IS NULL OR a.team IS NULL AS used_default
FROM open_fixtures f
LEFT JOIN form h ON h.league = f.league AND h.team = f.home
LEFT JOIN form a ON a.league = f.league AND a.team = f.away
