SELECT source_file, date_raw, home_team, away_team,
       first.fetched_at AS first_fetched_at, first.home_goals AS first_home_goals,
       first.away_goals AS first_away_goals, first.result AS first_result,
       last.fetched_at AS last_fetched_at, last.home_goals AS last_home_goals,
       last.away_goals AS last_away_goals, last.result AS last_result
FROM (
  SELECT source_file, date_raw, home_team, away_team,
         arg_min(struct_pack(fetched_at := fetched_at, home_goals := home_goals, away_goals := away_goals, result := result), fetched_at) AS first,
         arg_max(struct_pack(fetched_at := fetched_at, home_goals := home_goals, away_goals := away_goals, result := result), fetched_at) AS last
  FROM (
    SELECT DISTINCT ON (source_file, fetched_at, line_no) *,
           coalesce(CAST(home_goals AS VARCHAR), '~') || '|' || coalesce(CAST(away_goals AS VARCHAR), '~')
             || '|' || coalesce(result, '~') AS outcome
    FROM match_results
    WHERE date_raw IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
  )
  GROUP BY source_file, date_raw, home_team, away_team
  HAVING count(DISTINCT outcome) > 1
)
