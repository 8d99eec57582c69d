-- uses: matches, elo, features
SELECT league, team, venue, goals, corners, eff, btts, as_of FROM (
  SELECT *, match_date AS as_of,
         row_number() OVER (PARTITION BY league, team, venue ORDER BY match_date DESC, home_team DESC, away_team DESC) AS pick
  FROM form_sides
) WHERE pick = 1
