-- uses: fixtures
, changes AS (
  SELECT q.fixture_id, q.market, q.bookmaker, q.quoted_at, max(q.odds) AS odds, any_value(f.kickoff) AS kickoff
  FROM quotes q LEFT JOIN fixtures f ON f.fixture_id = q.fixture_id
  WHERE q.market IN ('W1', 'X', 'W2') AND q.odds > 1e0 AND NOT isnan(q.odds) AND (f.kickoff IS NULL OR q.quoted_at < f.kickoff)
  GROUP BY q.fixture_id, q.market, q.bookmaker, q.quoted_at
),
standing AS (
  SELECT *, lead(quoted_at) OVER (PARTITION BY fixture_id, market, bookmaker ORDER BY quoted_at) AS until FROM changes
),
best AS (
  SELECT i.fixture_id, i.quoted_at AS instant, any_value(s.kickoff) AS kickoff,
         max(s.odds) FILTER (s.market = 'W1') AS w1, max(s.odds) FILTER (s.market = 'X') AS x, max(s.odds) FILTER (s.market = 'W2') AS w2
  FROM (SELECT DISTINCT fixture_id, quoted_at FROM changes) i
  JOIN standing s ON s.fixture_id = i.fixture_id AND s.quoted_at <= i.quoted_at AND (s.until IS NULL OR s.until > i.quoted_at)
  GROUP BY i.fixture_id, i.quoted_at
),
judged AS (
  SELECT *, 1e0 / w1 + 1e0 / x + 1e0 / w2 AS cost, coalesce(1e0 / w1 + 1e0 / x + 1e0 / w2 < 1e0 - 1e-9, false) AS sure FROM best
),
runs AS (
  SELECT *, count(*) FILTER (NOT sure) OVER (PARTITION BY fixture_id ORDER BY instant) AS run,
         coalesce(lead(instant) OVER (PARTITION BY fixture_id ORDER BY instant), kickoff) AS next_at
  FROM judged
)
SELECT fixture_id, min(instant) AS started_at, arg_max(struct_pack(t := next_at), instant).t AS ended_at, arg_min(w1, instant) AS odds_home,
       arg_min(x, instant) AS odds_draw, arg_min(w2, instant) AS odds_away, max(1e0 / cost - 1e0) AS profit
FROM runs WHERE sure GROUP BY fixture_id, run
