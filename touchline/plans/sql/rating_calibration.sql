-- uses: matches, elo
SELECT CAST(floor(10e0 * p_home) AS INT) AS bucket, count(*) AS matches, avg(p_home) AS mean_p_home,
       avg(CASE WHEN result = 'H' THEN 1e0 ELSE 0e0 END) AS home_win_share, avg(p_draw) AS mean_p_draw,
       avg(CASE WHEN result = 'D' THEN 1e0 ELSE 0e0 END) AS draw_share
FROM (
  SELECT m.result, ph AS p_home, 1e0 - ph - pa AS p_draw
  FROM history h JOIN matches m USING (league, match_date, home_team, away_team),
  LATERAL (SELECT 1e0 / (1e0 + pow(10e0, (85e0 - (h.home_elo + 55e0 - h.away_elo)) / 400e0)) AS ph,
                  1e0 / (1e0 + pow(10e0, (85e0 + (h.home_elo + 55e0 - h.away_elo)) / 400e0)) AS pa)
  WHERE m.result IN ('H', 'D', 'A')
)
GROUP BY 1
