-- uses: matches, elo
SELECT league, match_date, home_team, away_team, home_elo, away_elo FROM history
