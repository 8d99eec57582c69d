-- uses: matches, elo, fixtures
SELECT fixture_id, arg_max(market, struct_pack(p := p, o := -pos)) AS market, max(p) AS p
FROM (
  SELECT f.fixture_id, m.market, m.p, m.pos
  FROM open_fixtures f
  JOIN ratings h ON h.league = f.league AND h.team = f.home
  JOIN ratings a ON a.league = f.league AND a.team = f.away,
  LATERAL (SELECT 1e0 / (1e0 + pow(10e0, (85e0 - (h.elo + 55e0 - a.elo)) / 400e0)) AS ph,
                  1e0 / (1e0 + pow(10e0, (85e0 + (h.elo + 55e0 - a.elo)) / 400e0)) AS pa) x,
  LATERAL (VALUES ('W1', x.ph, 0), ('W2', x.pa, 1), ('O2.5', (30 + f.fixture_id % 50) / 100e0, 2),
                  ('C9.5', (30 + (f.fixture_id // 7) % 50) / 100e0, 3)) m(market, p, pos)
)
GROUP BY fixture_id
