-- uses: matches, elo, fixtures
SELECT fixture_id, market, strategy, p, odds,
       CASE strategy
         WHEN 'rating' THEN CASE WHEN kelly / 4e0 * 100e0 > 0 THEN kelly / 4e0 * 100e0 END
         WHEN 'model' THEN CASE WHEN p * odds - 1e0 > 5e-2 THEN greatest(kelly / 4e0 * 100e0, 2e-1) END
         WHEN 'low_risk' THEN CASE WHEN p * odds > 1.02e0 THEN greatest(kelly / 8e0 * 100e0, 2e-1) END
         WHEN 'best_market' THEN CASE WHEN p * odds - 1e0 > 2e-2 THEN greatest(kelly / 8e0 * 100e0, 2e-1) END
         WHEN 'favourite' THEN CASE WHEN p * odds - 1e0 > 0 THEN greatest(kelly / 8e0 * 100e0, 2e-1) END
       END AS stake
FROM (
  SELECT c.fixture_id, c.market, s.strategy, c.p, q.odds, ((q.odds - 1e0) * c.p - (1e0 - c.p)) / (q.odds - 1e0) AS kelly
  FROM (
    SELECT f.fixture_id, m.market, m.p
    FROM open_fixtures f
    JOIN ratings h ON h.league = f.league AND h.team = f.home
    JOIN ratings a ON a.league = f.league AND a.team = f.away,
    LATERAL (SELECT 1e0 / (1e0 + pow(10e0, (85e0 - (h.elo + 55e0 - a.elo)) / 400e0)) AS ph,
                    1e0 / (1e0 + pow(10e0, (85e0 + (h.elo + 55e0 - a.elo)) / 400e0)) AS pa) x,
    LATERAL (VALUES ('W1', x.ph), ('1X', x.ph + (1e0 - x.ph - x.pa)), ('X2', x.pa + (1e0 - x.ph - x.pa))) m(market, p)
  ) c
  JOIN prices q ON q.fixture_id = c.fixture_id AND q.market = c.market
  CROSS JOIN (VALUES ('rating'), ('model'), ('low_risk'), ('best_market'), ('favourite')) s(strategy)
)
