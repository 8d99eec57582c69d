-- uses: matches
SELECT league, season, count(*) AS rows,
       avg(CASE WHEN home_shots IS NOT NULL THEN 1e0 ELSE 0e0 END) AS shots_share,
       avg(CASE WHEN home_sot IS NOT NULL THEN 1e0 ELSE 0e0 END) AS sot_share,
       avg(CASE WHEN home_corners IS NOT NULL THEN 1e0 ELSE 0e0 END) AS corners_share,
       avg(CASE WHEN odds_home IS NOT NULL AND NOT isnan(odds_home) THEN 1e0 ELSE 0e0 END) AS odds_home_share,
       avg(CASE WHEN odds_draw IS NOT NULL AND NOT isnan(odds_draw) THEN 1e0 ELSE 0e0 END) AS odds_draw_share,
       avg(CASE WHEN referee IS NOT NULL THEN 1e0 ELSE 0e0 END) AS referee_share
FROM season_rows
GROUP BY league, season
