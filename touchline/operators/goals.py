"""Goals expected of coming fixtures, from every team's attack and defence."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Results lose half their weight in this many days.
HALF_LIFE = 365.0


def _fit(tolerance: float = 1e-11, rounds: int = 100):
    """The strengths of one league's teams, from its summed scores per pair of home and away team."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        teams = sorted({*pdf["home_team"], *pdf["away_team"]})
        n, place = len(teams), {team: i for i, team in enumerate(teams)}
        home, away = (pdf[c].map(place).to_numpy() for c in ("home_team", "away_team"))
        weight, home_goals, away_goals = (pdf[c].to_numpy(float) for c in ("weight", "home_goals", "away_goals"))
        # Values are ordered base, home, attacks, defences. Everything is kept
        # per pair that has met or per team, never per possible pair.
        attack, defence = slice(2, 2 + n), slice(2 + n, 2 + 2 * n)

        def powers(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Per pair the sums of values that the home and the away side's goals depend on."""
            return x[0] + x[1] + x[attack][home] - x[defence][away], x[0] + x[attack][away] - x[defence][home]

        def collected(h: np.ndarray, a: np.ndarray) -> np.ndarray:
            """Per value the sum of what the pairs' home and away sides that depend on it hold."""
            attacks = np.bincount(home, h, n) + np.bincount(away, a, n)
            defences = np.bincount(away, h, n) + np.bincount(home, a, n)
            return np.concatenate([[h.sum() + a.sum(), h.sum()], attacks, -defences])

        def objective(x: np.ndarray) -> float:
            h, a = powers(x)
            return (weight * (np.exp(h) + np.exp(a)) - home_goals * h - away_goals * a).sum() + x @ x / 2

        def newton_step(slope: np.ndarray, at_home: np.ndarray, on_road: np.ndarray) -> np.ndarray:
            """The curvature's inverse times ``slope``, by conjugate gradients."""
            scale = 1 + np.abs(collected(at_home, on_road))
            step, rest = np.zeros_like(slope), slope.copy()
            move = rest / scale
            size = rest @ move
            for _ in range(10 * len(slope)):
                if np.abs(rest).max() <= 1e-8 * np.abs(slope).max():
                    break
                h, a = powers(move)
                bent = move + collected(at_home * h, on_road * a)
                length = size / (move @ bent)
                step += length * move
                rest -= length * bent
                scaled = rest / scale
                size, before = rest @ scaled, size
                move = scaled + size / before * move
            return step

        x = np.zeros(2 + 2 * n)
        for _ in range(rounds):
            at_home, on_road = (weight * np.exp(p) for p in powers(x))
            slope = x + collected(at_home - home_goals, on_road - away_goals)
            if np.abs(slope).max() < tolerance * max(1.0, home_goals.sum() + away_goals.sum()):
                break
            step = newton_step(slope, at_home, on_road)
            size, now = 1.0, objective(x)
            # Far from the solution a full step may overshoot; near it, rounding hides the gain.
            while size > 1e-6 and not objective(x - size * step) <= now + 1e-12 * abs(now):
                size /= 2
            x = x - size * step
        return pd.DataFrame({"league": pdf["league"].iloc[0], "team": teams, "base": x[0], "home": x[1], "attack": x[attack], "defence": x[defence]})

    return fit


def team_strengths(matches: DataFrame, as_of: dt.datetime, half_life: float = HALF_LIFE) -> DataFrame:
    """Attack and defence of every team with scores before the day of ``as_of``, and its league's ``base`` and ``home``.

    A side is expected to score exp(base + attack - opponent's defence) goals,
    and ``home`` is added for the home side. The values maximize the Poisson
    likelihood of all scores, weighted by age, less half the sum of their
    squares; one solution exists. Scores are summed per pair of teams before a
    league comes together, so a fit reads at most a row per pair, however long
    the history is.
    """
    day = F.lit(as_of.date())
    scores = matches.where((F.col("match_date") < day) & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    weight = F.pow(F.lit(0.5), F.date_diff(day, F.col("match_date")) / F.lit(half_life))
    pairs = scores.withColumn("weight", weight).groupBy("league", "home_team", "away_team").agg(
        *[F.sum(F.col("weight") * F.col(c)).alias(c) for c in ("home_goals", "away_goals")], F.sum("weight").alias("weight")
    )
    return pairs.groupBy("league").applyInPandas(
        _fit(), "league string, team string, base double, home double, attack double, defence double"
    )


def result_chances(home: Column, away: Column) -> Column:
    """Chances (home, draw, away) of a home win, draw and away win for independent Poisson scores with these means."""

    def chances(home: pd.Series, away: pd.Series) -> pd.DataFrame:
        highest = np.concatenate([home, away, [1.0]]).max()
        goals = np.arange(int(highest + 12 * np.sqrt(highest)) + 30)
        factorials = np.concatenate([[0.0], np.cumsum(np.log(goals[1:]))])
        h, a = (np.exp(goals * np.log(m.to_numpy()[:, None]) - m.to_numpy()[:, None] - factorials) for m in (home, away))
        below = [np.cumsum(p, 1) - p for p in (h, a)]
        return pd.DataFrame({"home": (h * below[1]).sum(1), "draw": (h * a).sum(1), "away": (a * below[0]).sum(1)})

    return F.pandas_udf(chances, "home double, draw double, away double")(home, away)


def expected_goals(fixtures: DataFrame, strengths: DataFrame) -> DataFrame:
    """Expected goals of both sides of every fixture, and the chances of results and goal markets that follow.

    ``fixtures`` has fixture_id, league, home, away and the teams that both names
    stand for (see ``aliases.with_teams``). A team without strengths counts as
    average (0), and so does a league without any.
    """
    rows = fixtures.join(strengths.groupBy("league").agg(F.first("base").alias("base"), F.first("home").alias("ground")), "league", "left")
    for side in ("home", "away"):
        own = strengths.select("league", F.col("team").alias(f"{side}_resolved"), F.col("attack").alias(f"{side}_attack"), F.col("defence").alias(f"{side}_defence"))
        rows = rows.join(own, ["league", f"{side}_resolved"], "left")
    rows = rows.fillna(0.0, ["base", "ground", "home_attack", "home_defence", "away_attack", "away_defence"])
    h, a = F.col("home_expected"), F.col("away_expected")
    rows = rows.select(
        "fixture_id", "league", "home", "away",
        F.exp(F.col("base") + F.col("ground") + F.col("home_attack") - F.col("away_defence")).alias("home_expected"),
        F.exp(F.col("base") + F.col("away_attack") - F.col("home_defence")).alias("away_expected"),
    ).withColumn("p", result_chances(h, a))
    total = h + a
    return rows.select(
        "fixture_id", "league", "home", "away", "home_expected", "away_expected",
        F.col("p.home").alias("p_home"), F.col("p.draw").alias("p_draw"), F.col("p.away").alias("p_away"),
        (1 - F.exp(-total) * (1 + total + total * total / 2)).alias("p_goals"), ((1 - F.exp(-h)) * (1 - F.exp(-a))).alias("p_btts"),
    )
