"""Jobs whose values depend on fitted forests: counts are exact, rows follow the stated rules."""

import math

import pytest
from pyspark.sql import functions as F

from touchline.operators import features
from touchline.operators.rolling import MARKET_FORM
from touchline.plans import batch, inputs, modelling

RULES = {
    # market gate, Kelly divisor, minimum stake
    "model_value_bets": (lambda p, o: p * o - 1 > 0.05, 4.0, 0.20),
    "low_risk_bets": (lambda p, o: p * o > 1.02, 8.0, 0.20),
    "best_market_bets": (lambda p, o: p * o - 1 > 0.02, 8.0, 0.20),
    "favourite_bets": (lambda p, o: p * o - 1 > 0, 8.0, 0.20),
}


@pytest.fixture(scope="module")
def prices(spark, small_dir):
    return {(r["fixture_id"], r["market"]): r["odds"] for r in batch.latest_quotes(spark, small_dir).collect()}


@pytest.mark.parametrize("job", sorted(RULES))
def test_rows_follow_their_own_price(spark, small_dir, prices, job):
    gate, divisor, floor = RULES[job]
    rows = getattr(modelling, job)(spark, small_dir).collect()
    open_ids = {r["fixture_id"] for r in batch.fixture_ratings(spark, small_dir).collect()}
    assert {r["fixture_id"] for r in rows} == open_ids and len(rows) == len(open_ids)
    for r in rows:
        if r["status"] in ("unknown_team", "too_risky"):
            assert r["stake"] is None and r["p"] is None
            continue
        assert r["odds"] == prices.get((r["fixture_id"], r["market"]))
        if r["odds"] is None:
            assert r["status"] == "no_quote" and r["stake"] is None
            continue
        p, o = r["p"], r["odds"]
        assert 0 <= p <= 1 and math.isclose(r["edge"], p * o - 1, rel_tol=1e-12, abs_tol=1e-12)
        if gate(p, o):
            b = o - 1
            assert r["status"] == "bet"
            assert math.isclose(r["stake"], max((b * p - (1 - p)) / b / divisor * 100, floor), rel_tol=1e-12)
        else:
            assert r["status"] == "no_value" and r["stake"] is None


def test_match_report_laws(spark, small_dir):
    rows = modelling.match_report(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert math.isclose(r["p_home"] + r["p_draw"] + r["p_away"], 1.0, abs_tol=1e-9)
        assert math.isclose(r["dnb_home"] + r["dnb_away"], 1.0, abs_tol=1e-9)
        assert all(0 <= r[c] <= 1 for c in ("p_goals", "p_btts", "p_corners"))


def test_result_model_counts(spark, small_dir):
    out = modelling.train_result_model(spark, small_dir).first()
    split = batch.chronological_split(spark, small_dir)
    basic = batch.basic_feature_matrix(spark, small_dir)
    assert out["train_rows"] == split.where(F.col("split") == "train").count()
    assert out["train_rows"] + out["test_rows"] == basic.count()
    test = split.where(F.col("split") == "test").join(basic, ["league", "match_date", "home_team", "away_team"])
    counts = [r["count"] for r in test.groupBy("label_result").count().collect()]
    assert math.isclose(out["majority_share"], max(counts) / sum(counts), rel_tol=1e-12)
    assert 0 <= out["accuracy"] <= 1


def test_market_models_report(spark, small_dir):
    rows = {r["market"]: r for r in modelling.train_market_models(spark, small_dir).collect()}
    n = batch.market_feature_matrix(spark, small_dir).count()
    assert set(rows) == {"result", "goals", "btts", "corners"}
    assert all(r["train_rows"] == n and 0 <= r["train_accuracy"] <= 1 for r in rows.values())
    assert rows["goals"]["classes"] <= 2 and rows["result"]["classes"] <= 3


def test_approx_league_summary_bounds(spark, small_dir):
    approx = {r["league"]: r for r in batch.approx_league_summary(spark, small_dir).collect()}
    exact = {r["league"]: r for r in batch.league_summary(spark, small_dir).collect()}
    matches = batch.standardize_matches(spark, small_dir)
    for lg, r in approx.items():
        assert r["matches"] == exact[lg]["matches"]
        assert abs(r["approx_teams"] - exact[lg]["teams"]) <= 0.05 * exact[lg]["teams"]
        totals = [m["t"] for m in matches.where(F.col("league") == lg).select(
            (F.col("home_goals") + F.col("away_goals")).alias("t")).where("t IS NOT NULL").collect()]
        t = r["approx_median_goals"]
        assert sum(x <= t for x in totals) >= 0.45 * len(totals) and sum(x >= t for x in totals) >= 0.45 * len(totals)


def test_walk_forward_rows_follow_their_own_values(spark, small_dir):
    rows = modelling.walk_forward_backtest(spark, small_dir).collect()
    basic = {(r["league"], r["match_date"], r["home_team"], r["away_team"]) for r in batch.basic_feature_matrix(spark, small_dir).collect()}
    keys = {(r["league"], r["match_date"], r["home_team"], r["away_team"]) for r in rows}
    assert rows and len(keys) == len(rows) and keys <= basic
    for r in rows:
        b = r["odds_home"] - 1
        assert r["model_year"] == int(r["season"][:4]) // 5 * 5 and b > 0 and 0 <= r["p"] <= 1
        assert math.isclose(r["edge"], r["p"] * r["odds_home"] - 1, abs_tol=1e-12)
        stake = max((b * r["p"] - (1 - r["p"])) / b / 4 * 100, 0.20) if r["edge"] > 0.05 else None
        assert stake == pytest.approx(r["stake"]) if stake else r["stake"] is r["profit"] is None
        assert stake is None or r["profit"] == pytest.approx(stake * b if r["won"] else -stake)


def test_many_matches_are_dealt_over_more_partitions(spark, small_dir, monkeypatch):
    before = {tuple(r) for r in inputs.rated_matches(spark, small_dir, MARKET_FORM).collect()}
    landed = inputs.raw_results(spark, small_dir).count()
    monkeypatch.setattr(inputs, "ROWS_PER_PARTITION", landed // 20)
    rated = inputs.rated_matches(spark, small_dir, MARKET_FORM)
    assert rated.rdd.getNumPartitions() >= 20 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {tuple(r) for r in rated.collect()} == before


def test_the_split_builds_its_table_once(spark, small_dir, capsys):
    batch.chronological_split(spark, small_dir).explain()
    assert "MapInArrow" not in capsys.readouterr().out


def test_forests_read_a_stored_split(spark, small_dir, capsys):
    table = batch.basic_feature_matrix(spark, small_dir)
    split = modelling._stored_split(table, (*features.BASIC_FEATURES, "label_result"))
    split.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert split.count() == table.count()
