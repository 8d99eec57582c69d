-- Training tables: matches with pre-match ratings and venue windows.
rated AS (
  SELECT m.league, m.match_date, m.home_team, m.away_team, m.home_goals, m.away_goals, m.result,
         m.home_shots, m.away_shots, m.home_sot, m.away_sot, m.home_corners, m.away_corners,
         m.odds_home, m.odds_draw, m.odds_away, h.home_elo, h.away_elo,
         CASE WHEN m.home_goals > 0 AND m.away_goals > 0 THEN 1 ELSE 0 END AS btts
  FROM matches m JOIN history h USING (league, match_date, home_team, away_team)
),
windowed AS (
  SELECT *,
         CASE WHEN count(home_sot) OVER h5 = 5 THEN avg(home_sot) OVER h5 END AS home_sot_avg,
         CASE WHEN count(away_sot) OVER a5 = 5 THEN avg(away_sot) OVER a5 END AS away_sot_avg,
         CASE WHEN count(home_goals) OVER h10 = 10 THEN avg(home_goals) OVER h10 END AS home_goals_avg,
         CASE WHEN count(away_goals) OVER a10 = 10 THEN avg(away_goals) OVER a10 END AS away_goals_avg,
         CASE WHEN count(home_corners) OVER h10 = 10 THEN avg(home_corners) OVER h10 END AS home_corners_avg,
         CASE WHEN count(away_corners) OVER a10 = 10 THEN avg(away_corners) OVER a10 END AS away_corners_avg,
         CASE WHEN count(home_shots) OVER h10 = 10 THEN avg(home_shots) OVER h10 END AS home_shots_avg,
         CASE WHEN count(away_shots) OVER a10 = 10 THEN avg(away_shots) OVER a10 END AS away_shots_avg,
         CASE WHEN count(btts) OVER h10 = 10 THEN avg(btts) OVER h10 END AS home_btts_rate,
         CASE WHEN count(btts) OVER a10 = 10 THEN avg(btts) OVER a10 END AS away_btts_rate
  FROM rated
  WINDOW h5 AS (PARTITION BY league, home_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         a5 AS (PARTITION BY league, away_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         h10 AS (PARTITION BY league, home_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
         a10 AS (PARTITION BY league, away_team ORDER BY match_date, home_team, away_team ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
),
basic_all AS (
  SELECT league, match_date, home_team, away_team, home_goals, away_goals, result, home_shots, away_shots,
         home_sot, away_sot, home_corners, away_corners, odds_home, odds_draw, odds_away, home_elo, away_elo,
         home_sot_avg, away_sot_avg, CASE result WHEN 'H' THEN 2 WHEN 'D' THEN 1 ELSE 0 END AS label_result
  FROM windowed
),
basic AS (
  SELECT * FROM basic_all WHERE COLUMNS(*) IS NOT NULL
),
market_all AS (
  SELECT league, match_date, home_team, away_team, home_goals, away_goals, result, home_shots, away_shots,
         home_sot, away_sot, home_corners, away_corners, odds_home, odds_draw, odds_away, home_elo, away_elo,
         home_goals_avg, away_goals_avg, home_corners_avg, away_corners_avg,
         home_goals_avg / CASE WHEN home_shots_avg = 0 THEN 1e0 ELSE home_shots_avg END AS home_shot_eff,
         away_goals_avg / CASE WHEN away_shots_avg = 0 THEN 1e0 ELSE away_shots_avg END AS away_shot_eff,
         home_btts_rate, away_btts_rate,
         CASE result WHEN 'H' THEN 2 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS label_result,
         CASE WHEN home_goals + away_goals > 2.5 THEN 1 ELSE 0 END AS label_goals,
         btts AS label_btts,
         CASE WHEN home_corners + away_corners > 9.5 THEN 1 ELSE 0 END AS label_corners
  FROM windowed
),
market AS (
  SELECT * FROM market_all WHERE COLUMNS(*) IS NOT NULL
),
form_sides AS (
  SELECT league, match_date, home_team, away_team, home_team AS team, 'home' AS venue,
         home_goals_avg AS goals, home_corners_avg AS corners, home_shot_eff AS eff, home_btts_rate AS btts FROM market
  UNION ALL
  SELECT league, match_date, home_team, away_team, away_team, 'away',
         away_goals_avg, away_corners_avg, away_shot_eff, away_btts_rate FROM market
),
form AS (
  SELECT league, team, goals, corners, eff, btts, as_of, venue FROM (
    SELECT *, match_date AS as_of,
           row_number() OVER (PARTITION BY league, team ORDER BY match_date DESC, home_team DESC, away_team DESC) AS pick
    FROM form_sides
  ) WHERE pick = 1
)
