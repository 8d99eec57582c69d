-- uses: matches, elo
SELECT league, season, match_date, bets, start * share AS staked, start * gain AS profit, start * (1e0 + gain) AS balance,
       1e0 - start * (1e0 + gain) / greatest(1e2, max(start * (1e0 + gain)) OVER (PARTITION BY league, season ORDER BY match_date)) AS drawdown
FROM (
  SELECT *, 1e2 * coalesce(product(1e0 + gain) OVER (
           PARTITION BY league, season ORDER BY match_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1e0) AS start
  FROM (
    SELECT league, season, match_date, count(*) AS bets, sum(stake / 1e2) / greatest(1e0, sum(stake / 1e2)) AS share,
           sum(stake / 1e2 * CASE WHEN won THEN b ELSE -1e0 END) / greatest(1e0, sum(stake / 1e2)) AS gain
    FROM (
      SELECT *, (b * p - (1e0 - p)) / b / 4e0 * 1e2 AS stake FROM (
        SELECT h.league, h.season, h.match_date, m.odds_home - 1e0 AS b, coalesce(m.result = 'H', false) AS won,
               1e0 / (1e0 + pow(10e0, (85e0 - (h.home_elo + 55e0 - h.away_elo)) / 400e0)) AS p
        FROM history h JOIN matches m USING (league, match_date, home_team, away_team)
        WHERE m.odds_home > 1e0 AND NOT isnan(m.odds_home)
      )
    ) WHERE stake > 0
    GROUP BY league, season, match_date
  )
)
