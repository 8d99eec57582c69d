SELECT league, raw_name, trim(replace(raw_name, 'Utd', 'United'), ' ' || chr(9) || chr(10)) AS team, count(*) AS uses
FROM (
  SELECT league, home_team AS raw_name FROM match_results
  UNION ALL
  SELECT league, away_team FROM match_results
) WHERE raw_name IS NOT NULL
GROUP BY league, raw_name
