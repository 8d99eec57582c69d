-- uses: matches
SELECT league, match_date, home_team, away_team, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT (coalesce(CAST(home_goals AS VARCHAR), '~') || '|' || coalesce(CAST(away_goals AS VARCHAR), '~')
                       || '|' || coalesce(result, '~'))) > 1 AS differing
FROM usable
GROUP BY league, match_date, home_team, away_team
HAVING count(*) > 1
