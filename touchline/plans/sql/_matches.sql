-- Shared stages: latest copy of every landed file, parsed dates, standardized matches.
season_rows AS (
  SELECT DISTINCT ON (r.source_file, r.fetched_at, r.line_no) r.*
  FROM match_results r
  JOIN (SELECT source_file, max(fetched_at) AS fetched_at FROM match_results GROUP BY source_file) n
    ON r.source_file = n.source_file AND r.fetched_at = n.fetched_at
),
raw_dates AS (
  SELECT DISTINCT date_raw FROM match_results WHERE date_raw IS NOT NULL
),
date_parts AS (
  SELECT date_raw,
         CASE WHEN regexp_matches(date_raw, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})$') THEN 'dmy'
              WHEN regexp_matches(date_raw, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN 'iso' END AS layout,
         string_split(date_raw, '/') AS dmy,
         string_split(date_raw, '-') AS ymd
  FROM raw_dates
),
date_fields AS (
  SELECT date_raw, layout,
         CASE layout WHEN 'dmy' THEN TRY_CAST(dmy[1] AS INT) WHEN 'iso' THEN TRY_CAST(ymd[3] AS INT) END AS d,
         CASE layout WHEN 'dmy' THEN TRY_CAST(dmy[2] AS INT) WHEN 'iso' THEN TRY_CAST(ymd[2] AS INT) END AS m,
         CASE layout WHEN 'dmy' THEN dmy[3] WHEN 'iso' THEN ymd[1] END AS y_text
  FROM date_parts
),
parsed_dates AS (
  SELECT date_raw,
         TRY_CAST(printf('%04d-%02d-%02d',
             CASE WHEN length(y_text) = 2
                  THEN CASE WHEN TRY_CAST(y_text AS INT) >= 69 THEN 1900 ELSE 2000 END + TRY_CAST(y_text AS INT)
                  ELSE TRY_CAST(y_text AS INT) END, m, d) AS DATE) AS match_date,
         CASE WHEN layout = 'dmy' AND length(y_text) = 2 THEN 'short_year'
              WHEN layout = 'dmy' THEN 'long_year'
              WHEN layout = 'iso' THEN 'iso' END AS kind
  FROM date_fields
  WHERE layout IS NOT NULL
),
cleaned AS (
  SELECT s.league, s.season, s.source_file, s.line_no, s.fetched_at, p.match_date,
         trim(replace(s.home_team, 'Utd', 'United'), ' ' || chr(9) || chr(10)) AS home_team,
         trim(replace(s.away_team, 'Utd', 'United'), ' ' || chr(9) || chr(10)) AS away_team,
         s.home_goals, s.away_goals, s.result, s.home_shots, s.away_shots, s.home_sot, s.away_sot,
         s.home_corners, s.away_corners,
         CASE WHEN isnan(s.odds_home) THEN NULL ELSE s.odds_home END AS odds_home,
         CASE WHEN isnan(s.odds_draw) THEN NULL ELSE s.odds_draw END AS odds_draw,
         CASE WHEN isnan(s.odds_away) THEN NULL ELSE s.odds_away END AS odds_away
  FROM season_rows s LEFT JOIN parsed_dates p ON s.date_raw = p.date_raw
),
usable AS (
  SELECT * FROM cleaned
  WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND home_team <> ''
    AND away_team IS NOT NULL AND away_team <> ''
),
matches AS (
  SELECT league, season,
         head * 64 + row_number() OVER (PARTITION BY head ORDER BY league, match_date, home_team, away_team) - 1 AS match_id,
         match_date, home_team, away_team, home_goals, away_goals, result, home_shots, away_shots,
         home_sot, away_sot, home_corners, away_corners, odds_home, odds_draw, odds_away
  FROM (
    SELECT *, CAST('0x' || substr(md5(concat_ws(chr(31), league, CAST(match_date AS VARCHAR), home_team, away_team)), 1, 14) AS BIGINT) AS head,
              row_number() OVER (PARTITION BY league, match_date, home_team, away_team
                                 ORDER BY fetched_at DESC, source_file, line_no) AS pick
    FROM usable
  ) WHERE pick = 1
)
