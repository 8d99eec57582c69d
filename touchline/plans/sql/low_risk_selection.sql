-- uses: matches, elo, fixtures
SELECT fixture_id,
       CASE WHEN p_1x > 0.75 THEN '1X' WHEN p_x2 > 0.75 THEN 'X2' END AS market,
       CASE WHEN p_1x > 0.75 THEN p_1x WHEN p_x2 > 0.75 THEN p_x2 END AS p
FROM (
  SELECT f.fixture_id, ph + (1e0 - ph - pa) AS p_1x, pa + (1e0 - ph - pa) AS p_x2
  FROM open_fixtures f
  JOIN ratings h ON h.league = f.league AND h.team = f.home
  JOIN ratings a ON a.league = f.league AND a.team = f.away,
  LATERAL (SELECT 1e0 / (1e0 + pow(10e0, (85e0 - (h.elo + 55e0 - a.elo)) / 400e0)) AS ph,
                  1e0 / (1e0 + pow(10e0, (85e0 + (h.elo + 55e0 - a.elo)) / 400e0)) AS pa)
)
