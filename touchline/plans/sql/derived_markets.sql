-- uses: matches, elo, fixtures
SELECT fixture_id, p_home + p_draw AS p_1x, p_away + p_draw AS p_x2,
       p_home / (p_home + p_away) AS dnb_home, p_away / (p_home + p_away) AS dnb_away,
       greatest(p_home, p_away) AS win_confidence, greatest(p_home, p_draw, p_away) AS confidence
FROM (
  SELECT f.fixture_id, ph AS p_home, 1e0 - ph - pa AS p_draw, pa AS p_away
  FROM open_fixtures f
  JOIN ratings h ON h.league = f.league AND h.team = f.home
  JOIN ratings a ON a.league = f.league AND a.team = f.away,
  LATERAL (SELECT 1e0 / (1e0 + pow(10e0, (85e0 - (h.elo + 55e0 - a.elo)) / 400e0)) AS ph,
                  1e0 / (1e0 + pow(10e0, (85e0 + (h.elo + 55e0 - a.elo)) / 400e0)) AS pa)
)
