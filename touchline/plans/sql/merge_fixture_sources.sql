-- uses: matches, elo, fixtures, names
SELECT coalesce(f.league, s.league) AS league, coalesce(f.home, s.home) AS home, coalesce(f.away, s.away) AS away,
       coalesce(f.kickoff, s.kickoff) AS kickoff,
       CASE WHEN f.league IS NULL THEN 'schedule' WHEN s.league IS NULL THEN 'feed' ELSE 'both' END AS source,
       coalesce(f.kickoff <> s.kickoff, false) AS moved, f.fixture_id, s.schedule_file, s.match_number
FROM (
  SELECT DISTINCT ON (league, home, away) * FROM (
    SELECT f.league, coalesce(h.team, f.home) AS home, coalesce(a.team, f.away) AS away, f.kickoff, f.fixture_id
    FROM open_fixtures f
    LEFT JOIN resolved h ON h.league = f.league AND h.name = f.home
    LEFT JOIN resolved a ON a.league = f.league AND a.name = f.away
  ) ORDER BY league, home, away, kickoff, fixture_id
) f
FULL JOIN (
  SELECT DISTINCT ON (league, home, away) * FROM (
    SELECT s.league, coalesce(h.team, s.home_team) AS home, coalesce(a.team, s.away_team) AS away,
           try_strptime(s.date_raw, '%d/%m/%Y %H:%M') AS kickoff, s.schedule_file, s.match_number
    FROM scheduled s
    LEFT JOIN resolved h ON h.league = s.league AND h.name = s.home_team
    LEFT JOIN resolved a ON a.league = s.league AND a.name = s.away_team
  ) WHERE kickoff >= TIMESTAMP '2026-03-15 00:00:00' ORDER BY league, home, away, kickoff, schedule_file, match_number
) s ON f.league = s.league AND f.home = s.home AND f.away = s.away
