-- uses: matches, elo, fixtures
SELECT f.fixture_id, f.league, f.home, f.away, h.elo AS home_elo, a.elo AS away_elo,
       1e0 / (1e0 + pow(10e0, (85e0 - (h.elo + 55e0 - a.elo)) / 400e0)) AS p_home,
       1e0 - 1e0 / (1e0 + pow(10e0, (85e0 - (h.elo + 55e0 - a.elo)) / 400e0))
           - 1e0 / (1e0 + pow(10e0, (85e0 + (h.elo + 55e0 - a.elo)) / 400e0)) AS p_draw,
       1e0 / (1e0 + pow(10e0, (85e0 + (h.elo + 55e0 - a.elo)) / 400e0)) AS p_away
FROM open_fixtures f
JOIN ratings h ON h.league = f.league AND h.team = f.home
JOIN ratings a ON a.league = f.league AND a.team = f.away
