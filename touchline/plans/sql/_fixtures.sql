-- Feed payloads flattened to the current fixture list, open fixtures, and current prices.
payload_items AS (
  SELECT payload_id, fetched_at, request_league,
         unnest(json_transform(body, '{"response": [{"fixture": {"id": "BIGINT", "timestamp": "BIGINT", "status": {"short": "VARCHAR"}}, "teams": {"home": {"name": "VARCHAR"}, "away": {"name": "VARCHAR"}}}]}').response) AS item
  FROM feed_payloads
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.response') = 'ARRAY'
),
fixtures AS (
  SELECT fixture_id, league, kickoff, home, away, status, fetched_at FROM (
    SELECT item.fixture.id AS fixture_id, request_league AS league,
           make_timestamp(item.fixture.timestamp * 1000000) AS kickoff,
           item.teams.home.name AS home, item.teams.away.name AS away,
           item.fixture.status.short AS status, fetched_at, payload_id,
           row_number() OVER (PARTITION BY item.fixture.id ORDER BY fetched_at DESC, payload_id DESC) AS pick
    FROM payload_items
  ) WHERE pick = 1
),
open_fixtures AS (
  SELECT * FROM fixtures WHERE kickoff >= TIMESTAMP '2026-03-15 00:00:00'
),
prices AS (
  SELECT fixture_id, market, league, bookmaker, odds, quoted_at FROM (
    SELECT q.fixture_id, q.market, q.league, q.bookmaker, q.odds, q.quoted_at,
           row_number() OVER (PARTITION BY q.fixture_id, q.market ORDER BY q.quoted_at DESC, q.odds DESC, q.bookmaker) AS pick
    FROM quotes q LEFT JOIN fixtures f ON q.fixture_id = f.fixture_id
    WHERE q.market IN ('W1', 'X', 'W2', '1X', 'X2', 'O2.5', 'BTTS', 'C9.5')
      AND q.odds IS NOT NULL AND NOT isnan(q.odds) AND q.odds > 1e0
      AND (f.kickoff IS NULL OR q.quoted_at < f.kickoff)
  ) WHERE pick = 1
)
