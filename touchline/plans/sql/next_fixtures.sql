-- uses: fixtures
SELECT league, CAST(rank AS INT) AS rank, fixture_id, kickoff, home, away FROM (
  SELECT *, row_number() OVER (PARTITION BY league ORDER BY kickoff, fixture_id) AS rank FROM open_fixtures
) WHERE rank <= 12
