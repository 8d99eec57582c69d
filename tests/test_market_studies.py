"""Price, preview and goal studies against plain versions over small made-up rows."""

import datetime as dt
import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from touchline.operators import arbitrage, goals, market_benchmark, previews, similar, spellings, teams
from touchline.operators.features import MARKET_FEATURES

KICKOFF = dt.datetime(2026, 3, 20, 15)
HOUR = dt.timedelta(hours=1)
QUOTES = "quote_id long, fixture_id long, league string, bookmaker string, market string, odds double, quoted_at timestamp_ntz"


def _sure_periods(rows, kickoff):
    """Periods of sure profit found by looking up every standing price at every instant."""
    periods, instants = [], sorted({r[5] for r in rows})
    for at, until in zip(instants, [*instants[1:], kickoff]):
        best = []
        for market in ("W1", "X", "W2"):
            last = {}
            for _, _, bookmaker, m, odds, quoted in sorted(rows, key=lambda r: (r[5], r[4])):
                if m == market and quoted <= at:
                    last[bookmaker] = odds
            best.append(max(last.values(), default=0))
        profit = 1 / sum(1 / o for o in best) - 1 if all(best) else 0
        if profit > 1e-8:
            if periods and periods[-1][1] == at:
                periods[-1][1:] = [until, periods[-1][2], max(periods[-1][3], profit)]
            else:
                periods.append([at, until, best, profit])
    return periods


def test_sure_profit_equals_a_plain_search(spark):
    draw = random.Random(2)
    rows = []
    for fixture in range(1, 31):
        for _ in range(40):
            quoted = KICKOFF - draw.randrange(1, 60) * HOUR
            rows.append((fixture, "L", draw.choice("abc"), draw.choice(["W1", "X", "W2"]), draw.choice([2.6, 2.8, 3.0, 3.2, 3.5]), quoted))
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], QUOTES)
    listed = spark.createDataFrame([(f, KICKOFF) for f in range(1, 16)], "fixture_id long, kickoff timestamp_ntz")
    got = {}
    for r in arbitrage.arbitrage_windows(table, listed).orderBy("started_at").collect():
        got.setdefault(r.fixture_id, []).append([r.started_at, r.ended_at, [r.odds_home, r.odds_draw, r.odds_away], pytest.approx(r.profit)])
    expected = {f: _sure_periods([r for r in rows if r[0] == f], KICKOFF if f < 16 else None) for f in range(1, 31)}
    assert got == {f: periods for f, periods in expected.items() if periods}
    assert len(got) > 20 and arbitrage.arbitrage_windows(table.limit(0), listed).count() == 0


def test_best_blend_of_ratings_and_prices(spark):
    draw = random.Random(3)
    rows = [("L", season, home, draw.uniform(0.05, 0.9) if season == "a" else home / 2, 1.06) for season in "abc" for home in (draw.uniform(0.1, 0.9) for _ in range(50))]
    rows = [(league, season, market, rating, book) if season == "c" else (league, season, rating, market, book) for league, season, rating, market, book in rows]
    table = spark.createDataFrame(rows, "league string, season string, rating double, market double, book double")
    got = {r.season: r for r in market_benchmark.market_benchmark(table).collect()}
    weights = np.linspace(0, 1, 20001)
    for season in "abc":
        rating, market = np.array([r[2:4] for r in rows if r[1] == season]).T
        losses = np.array([-np.log(w * rating + (1 - w) * market).mean() for w in weights])
        own = got[season]
        assert own.matches == 50 and math.isclose(own.margin, 0.06) and math.isclose(own.blend_loss, losses.min(), rel_tol=1e-8)
        assert math.isclose(own.rating_loss, losses[-1]) and math.isclose(own.market_loss, losses[0]) and abs(own.rating_weight - weights[losses.argmin()]) < 1e-3
    assert got["b"].rating_weight == 1 and got["c"].rating_weight == 0


def test_only_priced_matches_with_a_result_are_scored(spark):
    rows = [("H", 2.0, 4.0, 4.0), ("A", 2.0, 4.0, 5.0), ("h", 2.0, 4.0, 4.0), (None, 2.0, 4.0, 4.0), ("D", 1.0, 4.0, 4.0), ("D", None, 4.0, 4.0)]
    rated = spark.createDataFrame([("L", "s", 1500.0, 1500.0, *r) for r in rows], "league string, season string, home_elo double, away_elo double, result string, odds_home double, odds_draw double, odds_away double")
    got = sorted((r.market, r.rating, r.book) for r in market_benchmark.scored_matches(rated).collect())
    assert got == [(pytest.approx(0.2 / 0.95), pytest.approx(0.308764, abs=1e-6), pytest.approx(0.95)), (0.5, pytest.approx(0.456934, abs=1e-6), 1.0)]


def test_preview_of_meetings_runs_and_rest(spark):
    day = dt.date(2026, 3, 1)
    games = [(1, "A", "B", "H"), (2, "B", "A", "H"), (3, "B", "A", "D"), (4, "A", "C", "h"), (5, "C", "A", "A"), (6, "A", "C", None), (6, "D", "A", "H"), (19, "A", "B", "H")]
    matches = spark.createDataFrame([("L", day + dt.timedelta(d), h, a, r) for d, h, a, r in games] + [("M", day, "A", "B", "H")], "league string, match_date date, home_team string, away_team string, result string")
    fixtures = spark.createDataFrame(
        [(1, "L", "a", "b", KICKOFF, "A", "B"), (2, "L", "b", "?", KICKOFF, "B", None), (3, "L", "n", "a", KICKOFF, "New", "A")],
        "fixture_id long, league string, home string, away string, kickoff timestamp_ntz, home_resolved string, away_resolved string",
    )
    got = {r.fixture_id: tuple(r)[4:] for r in previews.match_previews(fixtures, matches).collect()}
    assert got == {1: (3, 1, 1, 1, "L-W-D", "DWL", 13, 16), 2: (0, 0, 0, 0, "DWL", "", 16, None), 3: (0, 0, 0, 0, "", "L-W-D", None, 13)}


def test_nearest_matches_equal_a_full_sort(spark):
    draw = random.Random(5)
    names = ("league", "match_date", "home_team", "away_team", *MARKET_FEATURES, "label_result", "label_goals", "label_btts", "label_corners")
    rows = []
    for i in range(300):
        features = [float(draw.randrange(4)) for _ in MARKET_FEATURES[:-1]] + [0.5]  # the last one never varies
        rows.append((draw.choice("LM"), dt.date(2020, 1, 1) + dt.timedelta(i // 9), f"t{i}", "x", *features, draw.randrange(3), *[draw.randrange(2) for _ in range(3)]))
    fixtures = [(i, league, *[float(draw.randrange(4)) for _ in MARKET_FEATURES]) for i, league in enumerate("LLMN")]
    listed = spark.createDataFrame(fixtures, ["fixture_id", "league", *MARKET_FEATURES])
    got = {r.fixture_id: r for r in similar.similar_matches(listed, spark.createDataFrame(rows, list(names)), k=20).collect()}
    for i, league, *features in fixtures[:3]:
        own = [r for r in rows if r[0] == league]
        spread = np.array([r[4:14] for r in own]).std(0)[:9]
        near = sorted((round(math.sqrt((((np.array(r[4:13]) - features[:9]) / spread) ** 2).sum()), 9), -r[1].toordinal(), r[2], r) for r in own)[:20]
        assert got[i].similar == 20 and math.isclose(got[i].farthest, near[-1][0], abs_tol=1e-8)
        shares = [np.mean([n[3][14] == v for n in near]) for v in (2, 1, 0)] + [np.mean([n[3][c] for n in near]) for c in (15, 16, 17)]
        assert list(got[i])[4:] == pytest.approx(shares)
    assert tuple(got[3])[1:] == ("N", 0, *[None] * 7)


def test_goal_strengths_are_the_best_and_leagues_are_apart(spark):
    draw = np.random.default_rng(6)
    as_of, rows = dt.datetime(2026, 3, 15), []
    for i in range(240):
        home, away = draw.choice(6, 2, replace=False)
        rows.append(("L", dt.date(2026, 3, 14) - dt.timedelta(int(i) * 5), f"t{home}", f"t{away}", int(draw.poisson(1 + home / 4)), int(draw.poisson(1))))
    rows += [("L", dt.date(2026, 3, 15), "t0", "t1", 90, 0), ("L", dt.date(2026, 3, 1), "t0", "late", None, 0), ("M", dt.date(2026, 3, 14), "t0", "t1", 0, 0)]
    table = spark.createDataFrame(rows, "league string, match_date date, home_team string, away_team string, home_goals int, away_goals int")
    strengths = goals.team_strengths(table, as_of)
    own = {r.team: r for r in strengths.where("league = 'L'").collect()}
    assert set(own) == {f"t{i}" for i in range(6)}

    # At the best values every slope is 0; it is computed here match by match.
    base, ground = own["t0"].base, own["t0"].home
    slope = {"base": -base, "ground": -ground} | {("a", t): -r.attack for t, r in own.items()} | {("d", t): -r.defence for t, r in own.items()}
    for _, day, home, away, h, a in rows[:240]:
        weight = 0.5 ** ((as_of.date() - day).days / 365)
        more_home = weight * (h - math.exp(base + ground + own[home].attack - own[away].defence))
        more_away = weight * (a - math.exp(base + own[away].attack - own[home].defence))
        for key, change in (("base", more_home + more_away), ("ground", more_home), (("a", home), more_home), (("d", away), -more_home), (("a", away), more_away), (("d", home), -more_away)):
            slope[key] += change
    assert max(map(abs, slope.values())) < 1e-7

    fixtures = spark.createDataFrame([(1, "L", "x", "y", "t5", "t0"), (2, "L", "x", "?", "t5", None), (3, "N", "x", "y", "t5", "t0")], "fixture_id long, league string, home string, away string, home_resolved string, away_resolved string")
    got = {r.fixture_id: r for r in goals.expected_goals(fixtures, strengths).collect()}
    assert math.isclose(got[1].home_expected, math.exp(base + ground + own["t5"].attack - own["t0"].defence))
    assert math.isclose(got[2].away_expected, math.exp(base - own["t5"].defence)) and (got[3].home_expected, got[3].away_expected) == (1, 1)
    for r in got.values():
        p = {(h, a): math.exp(-r.home_expected - r.away_expected) * r.home_expected**h * r.away_expected**a / math.factorial(h) / math.factorial(a) for h in range(40) for a in range(40)}
        chances = [sum(v for (h, a), v in p.items() if test(h, a)) for test in (lambda h, a: h > a, lambda h, a: h == a, lambda h, a: h < a, lambda h, a: h + a > 2, lambda h, a: h and a)]
        assert [r.p_home, r.p_draw, r.p_away, r.p_goals, r.p_btts] == pytest.approx(chances, abs=1e-12)


def test_spellings_of_one_team(spark):
    games = [("L", "Zoé  FC", "B"), ("L", "Zoé fc", "B"), ("L", "Zoé fc", "B"), ("L", "Zoe FC", "b"), ("M", "B", "Zoe FC")]
    matches = spark.createDataFrame([(league, dt.date(2020, 1, 1), h, a, 0, 0, "D") for league, h, a in games], "league string, match_date date, home_team string, away_team string, home_goals int, away_goals int, result string")
    names = spellings.team_spellings(teams.team_universe(matches))
    got = {(r.league, r.spelling): (r.team, r.uses, r.split_league) for r in names.collect()}
    assert got == {
        ("L", "Zoé  FC"): ("Zoé fc", 1, True), ("L", "Zoé fc"): ("Zoé fc", 2, True), ("L", "Zoe FC"): ("Zoe FC", 1, True),
        ("L", "B"): ("B", 3, True), ("L", "b"): ("B", 1, True), ("M", "B"): ("B", 1, False), ("M", "Zoe FC"): ("Zoe FC", 1, False),
    }
    merged = spellings.under_one_name(matches, names)
    assert merged.columns == matches.columns
    assert sorted((r.league, r.home_team, r.away_team) for r in merged.collect()) == sorted([("L", "Zoé fc", "B")] * 3 + [("L", "Zoe FC", "B"), ("M", "B", "Zoe FC")])


def test_a_league_of_many_teams_is_fitted_without_a_table_of_all_pairs():
    n = 1500
    teams_in_ring = [f"t{i:04}" for i in range(n)]
    pairs = pd.DataFrame({
        "league": "L", "home_team": teams_in_ring, "away_team": teams_in_ring[1:] + teams_in_ring[:1],
        "home_goals": np.arange(n) % 4.0, "away_goals": np.arange(n) % 3.0, "weight": 1.0,
    })
    tracemalloc.start()
    fitted = goals._fit()(pairs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(fitted) == n and peak < n * n * 8


def test_similar_matches_are_the_same_however_a_league_is_split(spark, monkeypatch):
    draw = random.Random(8)
    labels = ["label_result", "label_goals", "label_btts", "label_corners"]
    rows = [
        ("L", dt.date(2020, 1, 1) + dt.timedelta(i // 3), f"h{i}", "a", *[float(draw.randrange(5)) for _ in MARKET_FEATURES], i % 3, i % 2, 0, 1)
        for i in range(200)
    ]
    table = spark.createDataFrame(rows, ["league", "match_date", "home_team", "away_team", *MARKET_FEATURES, *labels])
    listed = spark.createDataFrame([(i, "L", *[float(i)] * 10) for i in range(4)], ["fixture_id", "league", *MARKET_FEATURES])
    whole = sorted(similar.similar_matches(listed, table, k=15).collect())
    monkeypatch.setattr(similar, "BLOCK_ROWS", 30)
    assert [list(r) for r in sorted(similar.similar_matches(listed, table, k=15).collect())] == [pytest.approx(list(r)) for r in whole]
