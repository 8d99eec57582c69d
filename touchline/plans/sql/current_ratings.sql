-- uses: matches, elo
SELECT league, team, elo FROM ratings
