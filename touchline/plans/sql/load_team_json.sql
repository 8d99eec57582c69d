-- uses: matches, elo, features
SELECT r.league, r.team, r.elo, f.goals, f.corners, f.eff, f.btts
FROM ratings r LEFT JOIN form f ON f.league = r.league AND f.team = r.team
