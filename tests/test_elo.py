import random
from touchline.operators import elo

SMALL = [("01/01/2020", "A", "B", "H"), ("02/01/2020", "B", "C", "D"), ("03/01/2020", "C", "A", "A"),
         ("04/01/2020", "A", "B", None)]


def _random_league(n, teams, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        h, a = rnd.sample(teams, 2)
        day = 1 + i // 3
        out.append((f"{day % 28 + 1:02d}/{(day // 28) % 12 + 1:02d}/20{10 + day // 336:02d}", h, a,
                    rnd.choice(["H", "D", "A", None, "x"])))
    return out


def _brute_force(rows):
    ratings, out = {}, {}
    for r in sorted(rows, key=lambda r: (r["match_date"], r["home_team"], r["away_team"])):
        h, a = ratings.get(r["home_team"], 1500.0), ratings.get(r["away_team"], 1500.0)
        s = {"H": 1.0, "A": 0.0}.get(r["result"], 0.5)
        d = 20 * (s - 1 / (1 + 10 ** ((a - h - 55) / 400)))
        out[(r["match_date"], r["home_team"], r["away_team"])] = (h, a)
        ratings[r["home_team"]], ratings[r["away_team"]] = h + d, a - d
    return out, ratings


def test_leaderboard_ties_by_name(spark):
    ratings = spark.createDataFrame([("L", "b", 1600.0), ("L", "a", 1600.0), ("L", "c", 1400.0)], "league string, team string, elo double")
    got = [(r["rank"], r["team"]) for r in elo.rating_leaderboard(ratings, k=2).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]
