-- uses: matches, elo
SELECT league, team, season, count(*) AS matches, arg_max(elo_after, seq) AS end_elo
FROM team_after GROUP BY league, team, season
