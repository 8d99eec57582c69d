-- Elo replay per league in match order: K 20, home advantage 55, start 1500.
seqm AS (
  SELECT league, season, row_number() OVER (PARTITION BY league ORDER BY match_date, home_team, away_team) AS seq,
         match_date, home_team, away_team,
         CASE result WHEN 'H' THEN 1e0 WHEN 'A' THEN 0e0 ELSE 5e-1 END AS score
  FROM matches
),
elo_state(league, seq, ratings, home_elo, away_elo, delta) AS (
  SELECT DISTINCT league, 0::BIGINT, MAP {}::MAP(VARCHAR, DOUBLE), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM seqm
  UNION ALL
  SELECT league, seq, map_concat(ratings, MAP([home_team, away_team], [rh + delta, ra - delta])), rh, ra, delta
  FROM (
    SELECT s.league, m.seq, s.ratings, m.home_team, m.away_team, rh, ra,
           20e0 * (m.score - 1e0 / (1e0 + pow(10e0, (ra - rh - 55e0) / 400e0))) AS delta
    FROM elo_state s JOIN seqm m ON m.league = s.league AND m.seq = s.seq + 1,
    LATERAL (SELECT coalesce(s.ratings[m.home_team], 1500e0) AS rh, coalesce(s.ratings[m.away_team], 1500e0) AS ra)
  )
),
history AS (
  SELECT m.league, m.season, m.seq, m.match_date, m.home_team, m.away_team, s.home_elo, s.away_elo, s.delta
  FROM elo_state s JOIN seqm m ON m.league = s.league AND m.seq = s.seq
),
team_after AS (
  SELECT league, season, seq, home_team AS team, home_elo + delta AS elo_after FROM history
  UNION ALL
  SELECT league, season, seq, away_team AS team, away_elo - delta AS elo_after FROM history
),
ratings AS (
  SELECT league, team, arg_max(elo_after, seq) AS elo FROM team_after GROUP BY league, team
)
