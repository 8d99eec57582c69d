-- uses: matches, elo
SELECT league, season, count(*) AS bets, sum(stake) AS staked, sum(profit) AS profit, sum(profit) / sum(stake) AS roi
FROM (
  SELECT league, season, stake, CASE WHEN won THEN stake * (odds_home - 1e0) ELSE -stake END AS profit
  FROM (
    SELECT *, ((odds_home - 1e0) * p - (1e0 - p)) / (odds_home - 1e0) / 4e0 * 100e0 AS stake,
           coalesce(result = 'H', false) AS won
    FROM (
      SELECT h.league, m.season, m.result, m.odds_home,
             1e0 / (1e0 + pow(10e0, (85e0 - (h.home_elo + 55e0 - h.away_elo)) / 400e0)) AS p
      FROM history h JOIN matches m USING (league, match_date, home_team, away_team)
      WHERE m.odds_home IS NOT NULL AND NOT isnan(m.odds_home) AND m.odds_home > 1e0
    )
  ) WHERE stake > 0
)
GROUP BY league, season
