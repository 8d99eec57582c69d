"""Strategy studies and name matching, each against values worked out by hand or by a plain version. All names are made up."""

import datetime as dt
import itertools
import math
import random

import pytest

from touchline.operators import aliases, backtest, elo, fixture_merge, outlook, rating_search, settlement

KICKOFF = dt.datetime(2026, 3, 20, 15)
DAY = dt.timedelta(days=1)


def test_bankroll_compounds_and_never_stakes_more_than_it_has(spark):
    bets = [("L", "s", dt.date(2020, 1, d), stake, won, odds) for d, stake, won, odds in (
        (1, 10.0, True, 3.0), (1, 10.0, False, 2.0), (2, 50.0, False, 2.0), (3, 150.0, True, 2.0), (3, 50.0, False, 2.0))]
    rows = backtest.bankroll_history(
        spark.createDataFrame(bets, "league string, season string, match_date date, stake double, won boolean, odds_home double")
    ).orderBy("match_date").collect()
    # 100 + 20 - 10 = 110; half is lost: 55; all of it is staked, three quarters win and one loses: 82.5.
    assert [(r.bets, r.staked, r.profit, r.balance) for r in rows] == [(2, 20.0, 10.0, pytest.approx(110)), (1, pytest.approx(55), pytest.approx(-55), pytest.approx(55)), (2, pytest.approx(55), pytest.approx(27.5), pytest.approx(82.5))]
    assert [r.drawdown for r in rows] == [pytest.approx(0), pytest.approx(0.5), pytest.approx(0.25)]


def test_rating_search_equals_separate_replays(spark):
    draw = random.Random(4)
    teams = ["A", "B", "C", "D", "P", "Q"]
    rows = []
    for day in range(200):
        home, away = draw.sample(teams[:4] if day % 3 else teams[4:], 2)
        rows.append((draw.choice(["L", "M"]), dt.date(2020, 1, 1) + day * DAY, home, away, draw.choice(["H", "H", "D", "A", "h", None])))
    matches = spark.createDataFrame(rows, "league string, match_date date, home_team string, away_team string, result string")
    got = {(r.league, r.k, r.home_advantage): r for r in rating_search.search_rating_settings(matches, elo.rating_pools(matches)).collect()}
    assert len(got) == 32
    for league, (k, advantage) in itertools.product("LM", rating_search.SETTINGS):
        ratings, losses = {}, []
        for _, _, home, away, result in sorted(r for r in rows if r[0] == league):
            gap = ratings.get(home, 1500) + advantage - ratings.get(away, 1500)
            p_home, p_away = 1 / (1 + 10 ** ((85 - gap) / 400)), 1 / (1 + 10 ** ((85 + gap) / 400))
            if result in ("H", "D", "A"):
                losses.append(-math.log({"H": p_home, "A": p_away, "D": 1 - p_home - p_away}[result]))
            delta = k * ({"H": 1, "A": 0}.get(result, 0.5) - 1 / (1 + 10 ** (-gap / 400)))
            ratings[home], ratings[away] = ratings.get(home, 1500) + delta, ratings.get(away, 1500) - delta
        own = got[league, k, advantage]
        assert own.matches == len(losses) and math.isclose(own.log_loss, sum(losses) / len(losses), rel_tol=1e-9)
    for league in "LM":
        order = sorted((round(r.log_loss, 9), r.k, r.home_advantage, r["rank"]) for r in got.values() if r.league == league)
        assert [o[3] for o in order] == list(range(1, 17))


def test_outlook_of_a_small_season(spark):
    # A leads B by a point; A and B have one match to come each against C, which is out of it.
    rows = [("f", 2, "L", "A", "B", "2 - 2"), ("f", 3, "L", "A", "C", "1 - 0"), ("f", 4, "L", "B", "C", "3 - 0"), ("f", 5, "L", "A", "D", None), ("f", 6, "L", "B", "D", "postponed"), ("g", 2, "L", "X", "Y", "0 - 0")]
    table = spark.createDataFrame([(*r, None, None) for r in rows], "schedule_file string, line_no int, league string, home string, away string, result_raw string, home_elo double, away_elo double")
    got = {(r.schedule_file, r.team): r for r in outlook.season_outlook(table).collect()}
    win, draw, loss = 0.456934, 0.234303, 0.308764  # equal ratings at home
    assert (got["f", "A"].played, got["f", "A"].points, got["f", "C"].points, got["f", "D"].played) == (2, 4, 0, 0)
    assert math.isclose(got["f", "A"].expected_points, 4 + 3 * win + draw, abs_tol=1e-5)
    assert math.isclose(got["f", "D"].expected_points, 2 * (3 * loss + draw), abs_tol=1e-5)
    level = win * win + draw * draw + loss * loss
    first = win * (draw + loss) + draw * loss + level / 2
    # D passes both only by beating both: then it has 6 points, and A and B have 4.
    assert abs(got["f", "A"].first_share - (first - loss * loss / 2)) < 0.02 and abs(got["f", "D"].first_share - loss * loss) < 0.02
    assert (got["g", "X"].first_share, got["g", "Y"].last_share) == (0.5, 0.5)


def test_names_resolve_and_suggest(spark):
    ratings = spark.createDataFrame([("L", "Redford United", 1600.0), ("L", "Redford Town", 1500.0), ("M", "Redford", 1400.0)], "league string, team string, elo double")
    known = spark.createDataFrame(
        [("Reds", "L", "Old", dt.datetime(2020, 1, 1)), ("Reds", "L", "Redford United", dt.datetime(2021, 1, 1)), ("Redford Town", "L", "Redford United", dt.datetime(2021, 1, 1)), ("Gone", "L", "Unrated", dt.datetime(2021, 1, 1))],
        "alias string, league string, team string, added_at timestamp_ntz",
    )
    names = spark.createDataFrame([("L", n) for n in ("Reds", "Reds", "Redford Town", "Gone", "Redford", None, "xy")], "league string, name string")
    found = aliases.resolve_names(names, known, ratings)
    assert {r["name"]: (r.team, r.elo) for r in found.collect()} == {
        "Reds": ("Redford United", 1600.0), "Redford Town": ("Redford Town", 1500.0), "Gone": ("Unrated", None), "Redford": (None, None), "xy": (None, None)}
    universe = spark.createDataFrame([("L", "Redford United", 3, 4), ("L", "REDFORD Town", 9, 9), ("L", "Bedford", 1, 1), ("L", "Oxy", 1, 1), ("M", "Redford", 5, 5)], "league string, team string, home_matches long, away_matches long")
    got = aliases.suggest_teams(found.where("team is null"), universe).orderBy("name", "rank").collect()
    assert [(r["name"], r["rank"], r.team, r.score, r.matches) for r in got] == [("Redford", 1, "REDFORD Town", 1.0, 18), ("Redford", 2, "Redford United", 1.0, 7), ("Redford", 3, "Bedford", 0.8, 2)]


def _names(spark):
    return spark.createDataFrame([("L", "A fc", "A", 1.0), ("L", "B", "B", 1.0), ("L", "C?", None, None)], "league string, name string, team string, elo double")


def test_settlement(spark):
    fixtures = spark.createDataFrame([(1, "L", "A fc", "B", KICKOFF), (2, "L", "B", "A fc", KICKOFF), (3, "L", "A fc", "C?", KICKOFF)], "fixture_id long, league string, home string, away string, kickoff timestamp_ntz")
    matches = spark.createDataFrame([("L", KICKOFF.date(), "A", "B", 1, 1, 5, None), ("L", KICKOFF.date(), "B", "A", 0, None, 6, 4)], "league string, match_date date, home_team string, away_team string, home_goals int, away_goals int, home_corners int, away_corners int")
    markets = ("W1", "X", "1X", "O2.5", "BTTS", "C9.5")
    prices = spark.createDataFrame([(f, m, 3.0) for f in (1, 2, 3) for m in markets], "fixture_id long, market string, odds double")
    got = {(r.fixture_id, r.market): (r.outcome, r.profit) for r in settlement.settle_markets(fixtures, prices, matches, _names(spark)).collect()}
    assert [got[1, m] for m in markets] == [("lost", -1.0), ("won", 2.0), ("won", 2.0), ("lost", -1.0), ("won", 2.0), ("void", 0.0)]
    assert [got[2, m][0] for m in markets] == ["void"] * 5 + ["won"]
    assert {got[3, m] for m in markets} == {("no_match", None)}


def test_fixture_sources_merge(spark):
    feed = spark.createDataFrame([(5, "L", "A fc", "B", KICKOFF + DAY), (4, "L", "A", "B", KICKOFF), (6, "L", "B", "C?", KICKOFF)], "fixture_id long, league string, home string, away string, kickoff timestamp_ntz")
    schedule = spark.createDataFrame([("s", 1, "L", "A fc", "B", KICKOFF + DAY), ("s", 2, "L", "B", "A fc", KICKOFF)], "schedule_file string, match_number int, league string, home string, away string, kickoff timestamp_ntz")
    got = {(r.home, r.away): (r.source, r.moved, r.kickoff, r.fixture_id, r.match_number) for r in fixture_merge.merge_fixtures(feed, schedule, _names(spark)).collect()}
    assert got == {("A", "B"): ("both", True, KICKOFF, 4, 1), ("B", "C?"): ("feed", False, KICKOFF, 6, None), ("B", "A"): ("schedule", False, KICKOFF, None, 2)}
