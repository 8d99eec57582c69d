-- uses: matches, elo, fixtures, names
, listed AS (
  SELECT f.fixture_id, f.league, f.home, f.away, CAST(f.kickoff AS DATE) AS day, h.team AS home_team, a.team AS away_team
  FROM open_fixtures f
  LEFT JOIN resolved h ON h.league = f.league AND h.name = f.home
  LEFT JOIN resolved a ON a.league = f.league AND a.name = f.away
),
met AS (
  SELECT l.fixture_id, count(*) AS meetings,
         count(*) FILTER (m.result = CASE WHEN m.home_team = l.home_team THEN 'H' ELSE 'A' END) AS home_wins,
         count(*) FILTER (m.result = 'D') AS draws,
         count(*) FILTER (m.result = CASE WHEN m.home_team = l.home_team THEN 'A' ELSE 'H' END) AS away_wins
  FROM listed l JOIN matches m ON m.league = l.league AND m.match_date < l.day
   AND ((m.home_team = l.home_team AND m.away_team = l.away_team) OR (m.home_team = l.away_team AND m.away_team = l.home_team))
  GROUP BY l.fixture_id
),
latest AS (
  SELECT s.fixture_id, s.side, s.day - m.match_date AS rest,
         CASE WHEN m.result = 'D' THEN 'D' WHEN m.result NOT IN ('H', 'A') OR m.result IS NULL THEN '-'
              WHEN (m.result = 'H') = (m.home_team = s.team) THEN 'W' ELSE 'L' END AS letter,
         row_number() OVER (PARTITION BY s.fixture_id, s.side ORDER BY m.match_date DESC, m.home_team DESC, m.away_team DESC) AS place
  FROM (SELECT fixture_id, league, day, 'home' AS side, home_team AS team FROM listed
        UNION ALL SELECT fixture_id, league, day, 'away', away_team FROM listed) s
  JOIN matches m ON m.league = s.league AND m.match_date < s.day AND (m.home_team = s.team OR m.away_team = s.team)
),
runs AS (
  SELECT fixture_id, side, string_agg(letter, '' ORDER BY place) AS run, min(rest) AS rest FROM latest WHERE place <= 5 GROUP BY fixture_id, side
)
SELECT l.fixture_id, l.league, l.home, l.away, coalesce(meetings, 0) AS meetings, coalesce(home_wins, 0) AS home_wins,
       coalesce(draws, 0) AS draws, coalesce(away_wins, 0) AS away_wins, coalesce(h.run, '') AS home_run, coalesce(a.run, '') AS away_run,
       CAST(h.rest AS INT) AS home_rest, CAST(a.rest AS INT) AS away_rest
FROM listed l
LEFT JOIN met ON met.fixture_id = l.fixture_id
LEFT JOIN runs h ON h.fixture_id = l.fixture_id AND h.side = 'home'
LEFT JOIN runs a ON a.fixture_id = l.fixture_id AND a.side = 'away'
