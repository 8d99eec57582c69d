"""How a running season may end: expected points and the chances to finish first or last."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.ratings import INITIAL_RATING, outcome_probabilities

# Seasons played to the end per schedule. The chances are then off by 0.005 at
# most in about two of three cases.
RUNS = 10_000
PLAYED = r"^([0-9]+) - ([0-9]+)$"


def _finish(runs: int):
    """Chances of one schedule's teams, from its matches played and to come."""

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["home", "away", "line_no"])
        teams = sorted({*pdf["home"], *pdf["away"]})
        place = {team: i for i, team in enumerate(teams)}
        home, away = pdf["home"].map(place).to_numpy(), pdf["away"].map(place).to_numpy()
        p_home, p_draw, p_away = (pdf[c].to_numpy(float) for c in ("p_home", "p_draw", "p_away"))
        played, points, expected = np.zeros(len(teams), int), np.zeros(len(teams), int), np.zeros(len(teams))
        done = pdf["played"].to_numpy(bool)
        for side, win in ((home, p_home), (away, p_away)):
            np.add.at(expected, side, 3 * win + p_draw)
            np.add.at(played, side[done], 1)
            np.add.at(points, side[done], (3 * win + p_draw)[done].astype(int))
        rng = np.random.default_rng(zlib.crc32(pdf["schedule_file"].iloc[0].encode()))
        final = np.tile(points, (runs, 1))
        for i in np.flatnonzero(~done):
            draw = rng.random(runs)
            won, lost = draw < p_home[i], draw >= p_home[i] + p_draw[i]
            final[:, home[i]] += np.where(won, 3, np.where(lost, 0, 1))
            final[:, away[i]] += np.where(lost, 3, np.where(won, 0, 1))
        shares = []
        for edge in (final.max(1), final.min(1)):
            level = final == edge[:, None]
            shares.append((level / level.sum(1)[:, None]).mean(0))
        return pd.DataFrame(
            {"schedule_file": pdf["schedule_file"].iloc[0], "team": teams, "league": pdf["league"].iloc[0], "played": played,
             "points": points, "expected_points": expected, "first_share": shares[0], "last_share": shares[1]}
        )

    return finish


def season_outlook(rows: DataFrame, runs: int = RUNS) -> DataFrame:
    """One row per schedule and team: matches played, points, expected final points, chance to finish first and last.

    ``rows`` has schedule_file, line_no, league, home, away, result_raw and both
    sides' ratings (null: the starting rating), which stay fixed. A win gives 3
    points, a draw 1. Expected points are exact; the chances come from playing
    the rest of the season ``runs`` times, teams level on points sharing the
    place. Schedules are independent, and each holds one season's matches.
    """
    goals = [F.regexp_extract("result_raw", PLAYED, i).try_cast("int") for i in (1, 2)]
    ratings = [F.coalesce(c, F.lit(INITIAL_RATING)) for c in ("home_elo", "away_elo")]
    rows = rows.withColumn("_h", goals[0]).withColumn("_a", goals[1])
    played = F.col("_h").isNotNull() & F.col("_a").isNotNull()
    results = (F.col("_h") > F.col("_a"), F.col("_h") == F.col("_a"), F.col("_h") < F.col("_a"))
    chances = [
        F.when(played, result.cast("double")).otherwise(p).alias(name)
        for name, result, p in zip(("p_home", "p_draw", "p_away"), results, outcome_probabilities(*ratings), strict=True)
    ]
    matches = rows.select("schedule_file", "line_no", "league", "home", "away", played.alias("played"), *chances)
    return matches.groupBy("schedule_file").applyInPandas(
        _finish(runs),
        "schedule_file string, team string, league string, played long, points long, expected_points double, first_share double, last_share double",
    )
