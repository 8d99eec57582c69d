-- uses: matches, elo, fixtures
SELECT fixture_id, market, league, taken_odds, closing_odds, taken_odds / closing_odds - 1e0 AS clv, p, p * taken_odds - 1e0 AS edge,
       CASE WHEN p IS NULL THEN NULL WHEN p * taken_odds - 1e0 > 5e-2 THEN 'model' WHEN p * taken_odds - 1e0 > 2e-2 THEN 'best_market'
            WHEN p * taken_odds - 1e0 > 0 THEN 'favourite' ELSE 'none' END AS gate
FROM (
  SELECT t.fixture_id, t.market, t.league, t.odds AS taken_odds, c.odds AS closing_odds,
         CASE t.market WHEN 'W1' THEN p_home WHEN 'X' THEN 1e0 - p_home - p_away WHEN 'W2' THEN p_away
                       WHEN '1X' THEN 1e0 - p_away WHEN 'X2' THEN 1e0 - p_home END AS p
  FROM (
    SELECT q.fixture_id, q.market, f.league, q.odds, row_number() OVER (
             PARTITION BY q.fixture_id, q.market
             ORDER BY q.quoted_at > f.kickoff - INTERVAL 3 DAY,
                      CASE WHEN q.quoted_at > f.kickoff - INTERVAL 3 DAY THEN q.quoted_at END,
                      q.quoted_at DESC, q.odds DESC, q.bookmaker) AS pick
    FROM quotes q JOIN open_fixtures f ON f.fixture_id = q.fixture_id
    WHERE q.market IN ('W1', 'X', 'W2', '1X', 'X2', 'O2.5', 'BTTS', 'C9.5')
      AND q.odds > 1e0 AND NOT isnan(q.odds) AND q.quoted_at < f.kickoff
  ) t
  JOIN prices c ON c.fixture_id = t.fixture_id AND c.market = t.market
  LEFT JOIN (
    SELECT f.fixture_id, 1e0 / (1e0 + pow(10e0, (85e0 - (h.elo + 55e0 - a.elo)) / 400e0)) AS p_home,
           1e0 / (1e0 + pow(10e0, (85e0 + (h.elo + 55e0 - a.elo)) / 400e0)) AS p_away
    FROM open_fixtures f JOIN ratings h ON h.league = f.league AND h.team = f.home JOIN ratings a ON a.league = f.league AND a.team = f.away
  ) e ON e.fixture_id = t.fixture_id
  WHERE t.pick = 1
)
