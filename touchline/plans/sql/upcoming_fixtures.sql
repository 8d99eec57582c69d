-- uses: fixtures
SELECT fixture_id, league, kickoff, home, away, status FROM fixtures
WHERE kickoff BETWEEN TIMESTAMP '2026-03-15 00:00:00' AND TIMESTAMP '2026-03-18 00:00:00'
