"""Which Elo settings forecast a league best: its whole history replayed under many settings at once.

One ordered pass carries a team's ratings under all settings side by side, so
the matches are sorted and read once, not once per setting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.ratings import DRAW_MARGIN, INITIAL_RATING, match_score
from touchline.operators.order import MATCH_KEY, MATCH_ORDER

# K factor and home advantage of each setting.
SETTINGS = tuple((k, advantage) for k in (10, 20, 30, 40) for advantage in (0, 25, 55, 85))


def _replay(settings: Sequence[tuple[float, float]], initial: float, margin: float):
    """A fold over sorted matches that sums, per league and setting, the loss of every forecast."""
    k = np.array([s[0] for s in settings], float)
    advantage = np.array([s[1] for s in settings], float)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[tuple, np.ndarray] = {}
        start = np.full(len(k), initial)
        for pdf in batches:
            if pdf.empty:
                continue
            gaps = np.empty((len(pdf), len(k)))
            columns = (pdf[c].to_numpy(dtype=object) for c in ("league", "_pool", "home_team", "away_team"))
            for i, (league, pool, home, away, score) in enumerate(zip(*columns, pdf["score"].to_numpy(float), strict=True)):
                home, away = (league, pool, home), (league, pool, away)
                own = ratings.get(home, start)
                gap = own + advantage - ratings.get(away, start)
                gaps[i] = gap
                delta = k * (score - 1 / (1 + 10 ** (-gap / 400)))
                ratings[home] = own + delta
                ratings[away] = ratings.get(away, start) - delta
            scored = pdf["result"].isin(["H", "D", "A"]).to_numpy()
            gaps, found = gaps[scored], pdf["result"].to_numpy(dtype=object)[scored]
            p_home, p_away = 1 / (1 + 10 ** ((margin - gaps) / 400)), 1 / (1 + 10 ** ((margin + gaps) / 400))
            p = np.where((found == "H")[:, None], p_home, np.where((found == "A")[:, None], p_away, 1 - p_home - p_away))
            losses = pd.DataFrame(-np.log(p)).groupby(pdf["league"].to_numpy(dtype=object)[scored])
            yield pd.DataFrame({"league": list(losses.groups), "matches": losses.size().to_numpy(), "losses": list(losses.sum().to_numpy())})

    return fold


def search_rating_settings(
    matches: DataFrame,
    pools: DataFrame,
    settings: Sequence[tuple[int, int]] = SETTINGS,
    initial: float = INITIAL_RATING,
    margin: float = DRAW_MARGIN,
) -> DataFrame:
    """Mean log loss of every setting in every league, and its rank there.

    Every match changes the ratings; only those with result 'H', 'D' or 'A' are
    scored, each by the forecast made before it. ``pools`` (see
    ``elo.rating_pools``) lets the independent parts of a league replay in
    parallel. Ranks go by the loss rounded to 9 decimals, ties to the smaller K
    factor, then the smaller home advantage.
    """
    home_pool = pools.select("league", F.col("team").alias("home_team"), F.col("pool").alias("_pool"))
    rows = matches.select(*MATCH_KEY, "result", match_score(F.col("result")).alias("score")).join(home_pool, ["league", "home_team"], "left")
    partitions = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(partitions, "league", "_pool").sortWithinPartitions("league", "_pool", *MATCH_ORDER)
    sums = ordered.mapInPandas(_replay(settings, initial, margin), "league string, matches long, losses array<double>")
    totals = sums.groupBy("league").agg(F.sum("matches").alias("matches"), *[F.sum(F.col("losses")[i]).alias(f"_{i}") for i in range(len(settings))])
    options = [
        F.struct(F.lit(int(k)).alias("k"), F.lit(int(a)).alias("home_advantage"), (F.col(f"_{i}") / F.col("matches")).alias("log_loss"))
        for i, (k, a) in enumerate(settings)
    ]
    best = Window.partitionBy("league").orderBy(F.round("log_loss", 9), "k", "home_advantage")
    return totals.where("matches > 0").select("league", "matches", F.inline(F.array(*options))).select(
        "league", "k", "home_advantage", "matches", "log_loss", F.row_number().over(best).cast("int").alias("rank")
    )
