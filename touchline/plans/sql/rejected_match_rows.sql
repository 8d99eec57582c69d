-- uses: matches
SELECT * FROM (
  SELECT s.source_file, s.line_no, s.date_raw, s.home_team, s.away_team,
         CASE WHEN p.match_date IS NULL THEN 'bad_date'
              WHEN s.home_team IS NULL OR trim(s.home_team, ' ' || chr(9) || chr(10)) = ''
                OR s.away_team IS NULL OR trim(s.away_team, ' ' || chr(9) || chr(10)) = '' THEN 'no_team' END AS reason
  FROM season_rows s LEFT JOIN parsed_dates p ON s.date_raw = p.date_raw
) WHERE reason IS NOT NULL
