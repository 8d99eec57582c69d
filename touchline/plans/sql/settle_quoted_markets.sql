-- uses: matches, elo, fixtures, names
SELECT fixture_id, market, league, odds, outcome,
       CASE outcome WHEN 'won' THEN odds - 1e0 WHEN 'lost' THEN -1e0 WHEN 'void' THEN 0e0 END AS profit
FROM (
  SELECT *, CASE WHEN match_id IS NULL THEN 'no_match' WHEN won IS NULL THEN 'void' WHEN won THEN 'won' ELSE 'lost' END AS outcome
  FROM (
    SELECT f.fixture_id, p.market, f.league, p.odds, m.match_id,
           CASE p.market WHEN 'W1' THEN home_goals > away_goals WHEN 'X' THEN home_goals = away_goals WHEN 'W2' THEN home_goals < away_goals
                         WHEN '1X' THEN home_goals >= away_goals WHEN 'X2' THEN home_goals <= away_goals
                         WHEN 'O2.5' THEN home_goals + away_goals > 2 WHEN 'BTTS' THEN home_goals * away_goals > 0 AND home_goals + away_goals > 0
                         WHEN 'C9.5' THEN home_corners + away_corners > 9 END AS won
    FROM fixtures f
    JOIN prices p ON p.fixture_id = f.fixture_id
    LEFT JOIN resolved h ON h.league = f.league AND h.name = f.home
    LEFT JOIN resolved a ON a.league = f.league AND a.name = f.away
    LEFT JOIN matches m ON m.league = f.league AND m.home_team = h.team AND m.away_team = a.team AND m.match_date = CAST(f.kickoff AS DATE)
    WHERE f.kickoff < TIMESTAMP '2026-03-15 00:00:00'
  )
)
