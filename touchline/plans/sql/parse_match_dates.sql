-- uses: matches
SELECT r.date_raw, p.match_date, CASE WHEN p.match_date IS NOT NULL THEN p.kind END AS format
FROM raw_dates r LEFT JOIN parsed_dates p ON r.date_raw = p.date_raw
