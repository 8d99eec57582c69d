-- uses: matches
SELECT league, match_date, home_team, away_team,
       CASE result WHEN 'H' THEN 2 WHEN 'D' THEN 1 ELSE 0 END AS label_lenient,
       CASE result WHEN 'H' THEN 2 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS label_strict,
       CASE WHEN home_goals + away_goals > 2.5 THEN 1 ELSE 0 END AS label_goals,
       CASE WHEN home_goals > 0 AND away_goals > 0 THEN 1 ELSE 0 END AS label_btts,
       CASE WHEN home_corners + away_corners > 9.5 THEN 1 ELSE 0 END AS label_corners
FROM matches
