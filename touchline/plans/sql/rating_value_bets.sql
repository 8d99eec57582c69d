-- uses: matches, elo, fixtures
SELECT fixture_id, league, home, away, 'W1' AS market, p, odds, p * odds - 1e0 AS edge,
       CASE WHEN status = 'bet' THEN stake END AS stake, status
FROM (
  SELECT *, CASE WHEN NOT known THEN 'unknown_team' WHEN odds IS NULL THEN 'no_quote'
                 WHEN stake > 0 THEN 'bet' ELSE 'no_value' END AS status
  FROM (
    SELECT *, ((odds - 1e0) * p - (1e0 - p)) / (odds - 1e0) / 4e0 * 100e0 AS stake
    FROM (
      SELECT f.fixture_id, f.league, f.home, f.away, h.team IS NOT NULL AND a.team IS NOT NULL AS known,
             CASE WHEN h.team IS NOT NULL AND a.team IS NOT NULL
                  THEN 1e0 / (1e0 + pow(10e0, (85e0 - (h.elo + 55e0 - a.elo)) / 400e0)) END AS p,
             q.odds
      FROM open_fixtures f
      LEFT JOIN ratings h ON h.league = f.league AND h.team = f.home
      LEFT JOIN ratings a ON a.league = f.league AND a.team = f.away
      LEFT JOIN prices q ON q.fixture_id = f.fixture_id AND q.market = 'W1'
    )
  )
)
