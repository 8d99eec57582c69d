SELECT schedule_file, match_number, kickoff, home, away FROM (
  SELECT s.schedule_file, s.match_number,
         CASE WHEN regexp_matches(s.date_raw, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$')
              THEN try_strptime(s.date_raw, '%d/%m/%Y %H:%M') END AS kickoff,
         s.home_team AS home, s.away_team AS away,
         row_number() OVER (PARTITION BY s.schedule_file, s.match_number ORDER BY s.line_no) AS pick
  FROM schedule_rows s
  JOIN (SELECT schedule_file, max(fetched_at) AS fetched_at FROM schedule_rows GROUP BY schedule_file) n
    ON s.schedule_file = n.schedule_file AND s.fetched_at = n.fetched_at
) WHERE pick = 1 AND kickoff BETWEEN TIMESTAMP '2026-03-15 00:00:00' AND TIMESTAMP '2026-03-18 00:00:00'
