-- Latest schedule copies, and the team that every feed or schedule name stands for.
scheduled AS (
  SELECT DISTINCT ON (s.schedule_file, s.line_no) s.*, upper(regexp_extract(s.schedule_file, 'schedules/([^-]*)-', 1)) AS league
  FROM schedule_rows s
  JOIN (SELECT schedule_file, max(fetched_at) AS fetched_at FROM schedule_rows GROUP BY schedule_file) n
    ON s.schedule_file = n.schedule_file AND s.fetched_at = n.fetched_at
),
names AS (
  SELECT league, home AS name FROM fixtures UNION SELECT league, away FROM fixtures
  UNION SELECT league, home_team FROM scheduled UNION SELECT league, away_team FROM scheduled
),
resolved AS (
  SELECT n.league, n.name, CASE WHEN r.team IS NOT NULL THEN n.name ELSE a.team END AS team
  FROM names n
  LEFT JOIN ratings r ON r.league = n.league AND r.team = n.name
  LEFT JOIN (
    SELECT league, alias, arg_max(team, struct_pack(t := added_at, n := team)) AS team FROM team_aliases GROUP BY league, alias
  ) a ON a.league = n.league AND a.alias = n.name
  WHERE n.name IS NOT NULL
)
