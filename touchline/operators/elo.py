"""Elo ratings replayed through each league's whole history.

Every update depends on the opponent's current rating, so no window function
or per-team aggregate can express the replay: it is an ordered fold over a
league. The plan hash-partitions by league, sorts each partition in match
order (the JVM sort spills to disk), and streams the sorted rows through
``mapInArrow``. The fold keeps only a dictionary of ratings keyed by
(league, team), carried across Arrow batches, so memory stays bounded by the
number of teams however long a league's history is. Carried columns pass
through as they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.ratings import HOME_ADVANTAGE, INITIAL_RATING, K_FACTOR, match_score
from touchline.operators.order import MATCH_KEY, MATCH_ORDER, order_struct


def _fold(k: float, home_adv: float, initial: float, carry: Sequence[str], seeded: bool):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratings: dict[tuple[str, str], float] = {}
        for batch in batches:
            if seeded:
                # Seed rows sort first within their league and set starting ratings.
                seeds = batch.column("_seed_elo").is_valid()
                first = batch.filter(seeds)
                for lg, team, elo in zip(*(first.column(c).to_pylist() for c in ("league", "home_team", "_seed_elo")), strict=True):
                    ratings[(lg, team)] = elo
                batch = batch.filter(pc.invert(seeds))
            n = batch.num_rows
            leagues, homes, aways = (batch.column(c).to_pylist() for c in ("league", "home_team", "away_team"))
            scores = batch.column("score").to_numpy(zero_copy_only=False).tolist()
            home_pre = np.empty(n)
            away_pre = np.empty(n)
            deltas = np.empty(n)
            get = ratings.get
            for i in range(n):
                hk = (leagues[i], homes[i])
                ak = (leagues[i], aways[i])
                rh = get(hk, initial)
                ra = get(ak, initial)
                expected = 1.0 / (1.0 + 10.0 ** ((ra - rh - home_adv) / 400.0))
                delta = k * (scores[i] - expected)
                home_pre[i] = rh
                away_pre[i] = ra
                deltas[i] = delta
                ratings[hk] = rh + delta
                ratings[ak] = get(ak, initial) - delta
            names = ["league", "match_date", "home_team", "away_team", *carry]
            values = [pa.array(x) for x in (home_pre, away_pre, deltas)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *values], [*names, "home_elo", "away_elo", "delta"])

    return fold


def _linked_teams():
    """A function from linked pairs of teams to (league, team, pool), a pool being named by its smallest team.

    Built as a closure so executors receive it by value, without importing this package.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[tuple, tuple] = {}

        def root(x: tuple) -> tuple:
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for pdf in batches:
            for league, a, b in zip(*(pdf[c].to_numpy(dtype=object) for c in ("league", "home_team", "away_team")), strict=True):
                low, high = sorted((root((league, a)), root((league, b))))
                parent[high] = low
        yield pd.DataFrame([(league, team, root((league, team))[1]) for league, team in parent], columns=["league", "team", "pool"])

    return link


def rating_pools(pairs: DataFrame) -> DataFrame:
    """(league, team, pool): teams linked by any match share a pool.

    Ratings in one pool never depend on another pool, so pools can be replayed
    in parallel with exactly the league's results. The distinct pairs of teams
    are first linked where they lie, which leaves one row per team and partition
    to bring together by league. Extra pairs can only merge pools, which keeps
    the replay exact.
    """
    distinct = pairs.select("league", "home_team", "away_team").where(
        F.col("league").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    ).distinct()
    schema = "league string, team string, pool string"
    linked = distinct.mapInPandas(_linked_teams(), schema).select(
        "league", F.col("team").alias("home_team"), F.col("pool").alias("away_team")
    )
    return linked.repartition("league").mapInPandas(_linked_teams(), schema)


def in_pools(matches: DataFrame, pools: DataFrame, partitions: int | None = None) -> DataFrame:
    """Matches with their rating pool as ``_pool``, each pool's in one partition."""
    n = partitions or int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    home_pool = pools.select("league", F.col("team").alias("home_team"), F.col("pool").alias("_pool"))
    placed = matches.join(home_pool, ["league", "home_team"], "left").withColumn("_pool", F.coalesce("_pool", F.col("home_team")))
    return placed.repartition(n, "league", "_pool")


def replay_elo(
    matches: DataFrame,
    k: float = K_FACTOR,
    home_adv: float = HOME_ADVANTAGE,
    initial: float = INITIAL_RATING,
    carry: Sequence[str] = (),
    partitions: int | None = None,
    seed: DataFrame | None = None,
    pools: DataFrame | None = None,
) -> DataFrame:
    """Both teams' ratings before every match, plus the home rating change ``delta``.

    The away rating changes by ``-delta``; there is no reset between seasons.
    ``carry`` names extra match columns passed through unchanged. ``seed``
    (league, team, elo) gives starting ratings, so a league can continue from
    saved state instead of being replayed from its first match. ``pools``
    (from :func:`rating_pools`) splits a league into independent rating pools
    that replay in parallel; without it a league is one replay. Matches from
    :func:`in_pools` are replayed where they lie.
    """
    spark = matches.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = [c for c in matches.columns if c == "_pool"]
    inputs = matches.select(
        *MATCH_KEY, *placed, *carry, match_score(F.col("result")).alias("score")
    )
    if seed is not None:
        inputs = inputs.withColumn("_seed_elo", F.lit(None).cast("double")).withColumn("_kind", F.lit(1))
        seeds = seed.select(
            "league",
            F.lit(None).cast(inputs.schema["match_date"].dataType).alias("match_date"),
            F.col("team").alias("home_team"),
            F.lit(None).cast("string").alias("away_team"),
            *[F.lit(None).cast(inputs.schema[c].dataType).alias(c) for c in carry],
            F.lit(None).cast("double").alias("score"),
            F.col("elo").cast("double").alias("_seed_elo"),
            F.lit(0).alias("_kind"),
        )
        # A league's seeds serve all its pools, so it is replayed as one.
        ordered = seeds.unionByName(inputs.drop("_pool")).repartition(n, "league").sortWithinPartitions("league", "_kind", *MATCH_ORDER)
    elif placed or pools is not None:
        dealt = inputs if placed else in_pools(inputs, pools, n)
        ordered = dealt.sortWithinPartitions("league", "_pool", *MATCH_ORDER)
    else:
        ordered = inputs.repartition(n, "league").sortWithinPartitions("league", *MATCH_ORDER)
    carried = [inputs.schema[c] for c in carry]
    schema = T.StructType(
        [inputs.schema[c] for c in MATCH_KEY]
        + carried
        + [
            T.StructField("home_elo", T.DoubleType()),
            T.StructField("away_elo", T.DoubleType()),
            T.StructField("delta", T.DoubleType()),
        ]
    )
    return ordered.mapInArrow(_fold(k, home_adv, initial, tuple(carry), seed is not None), schema)


def rating_history(history: DataFrame) -> DataFrame:
    """The pre-match rating table: one row per match with both ratings before it."""
    return history.select(*MATCH_KEY, "home_elo", "away_elo")


def team_ratings_after(history: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per team and match with the team's rating right after that match."""
    extra = [F.col(c) for c in carry]
    # A team listed against itself gains what it loses.
    delta = F.when(F.col("home_team") == F.col("away_team"), 0.0).otherwise(F.col("delta"))
    home = F.struct(
        F.col("home_team").alias("team"),
        (F.col("home_elo") + delta).alias("elo_after"),
    )
    away = F.struct(
        F.col("away_team").alias("team"),
        (F.col("away_elo") - delta).alias("elo_after"),
    )
    return history.select(
        "league", *MATCH_ORDER, *extra, F.inline(F.array(home, away))
    )


def current_ratings(history: DataFrame) -> DataFrame:
    """Every team's rating after its league's last match (a partial aggregate per team)."""
    sides = team_ratings_after(history)
    return sides.groupBy("league", "team").agg(
        F.max_by(F.col("elo_after"), order_struct()).alias("elo")
    )


def rating_leaderboard(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-rated teams per league, ties by team name; a per-league top-k."""
    w = Window.partitionBy("league").orderBy(F.col("elo").desc(), F.col("team").asc())
    return (
        ratings.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("league", "rank", "team", "elo")
    )


def rating_trajectory(history_with_season: DataFrame) -> DataFrame:
    """Each team's rating at the end of every season it played, with its match count."""
    sides = team_ratings_after(history_with_season, carry=("season",))
    return sides.groupBy("league", "team", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.max_by(F.col("elo_after"), order_struct()).alias("end_elo"),
    )
