-- uses: matches, elo
SELECT league, CAST(rank AS INT) AS rank, team, elo FROM (
  SELECT league, team, elo, row_number() OVER (PARTITION BY league ORDER BY elo DESC, team) AS rank FROM ratings
) WHERE rank <= 10
