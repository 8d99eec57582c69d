-- uses: matches
SELECT league, match_date, home_team AS team, 'home' AS venue, away_team AS opponent,
       home_goals AS goals_for, away_goals AS goals_against, result FROM matches
UNION ALL
SELECT league, match_date, away_team, 'away', home_team, away_goals, home_goals, result FROM matches
