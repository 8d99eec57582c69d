"""Rating forecasts scored against the bookmaker's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.ratings import outcome_probabilities

SEASON = ("league", "season")
# Each search pass tries this many steps between two weights and keeps the two
# steps around the best one: five passes place the weight to within 0.00002.
STEPS = 16
PASSES = 5


def _actual(home: Column, draw: Column, away: Column) -> Column:
    """The value that belongs to a match's actual result."""
    return F.when(F.col("result") == "H", home).when(F.col("result") == "D", draw).otherwise(away)


def scored_matches(rated: DataFrame) -> DataFrame:
    """Both forecasts' probability of the actual result, for matches with a result and three prices above 1.

    ``book`` is the sum of the inverse odds: 1 plus the bookmaker's margin.
    """
    odds = [F.col(c) for c in ("odds_home", "odds_draw", "odds_away")]
    priced = rated.where(F.col("result").isin("H", "D", "A") & (odds[0] > 1) & (odds[1] > 1) & (odds[2] > 1))
    book = 1 / odds[0] + 1 / odds[1] + 1 / odds[2]
    rating = _actual(*outcome_probabilities(F.col("home_elo"), F.col("away_elo")))
    return priced.select(*SEASON, rating.alias("rating"), (1 / _actual(*odds) / book).alias("market"), book.alias("book"))


def market_benchmark(scored: DataFrame, steps: int = STEPS, passes: int = PASSES) -> DataFrame:
    """Per league and season: the mean log loss of ratings, of prices, and of their best blend.

    ``scored`` is the output of :func:`scored_matches`; it is read once per pass,
    so store it first. ``rating_weight`` is the share of the rating forecast in
    the blend: near 0, ratings know nothing that prices don't. The loss is convex
    in that weight, so the best weight lies next to the best step of each pass.
    Every pass is one aggregate that is combined before its shuffle.
    """

    def loss(p: Column) -> Column:
        return F.avg(-F.ln(p))

    totals = scored.groupBy(*SEASON).agg(
        F.count(F.lit(1)).alias("matches"), (F.avg("book") - 1).alias("margin"),
        loss(F.col("rating")).alias("rating_loss"), loss(F.col("market")).alias("market_loss"),
    )
    bounds = totals.select(*SEASON, F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    for _ in range(passes):
        def weight(step: int) -> Column:
            return F.col("low") + (F.col("high") - F.col("low")) * (step / steps)

        blends = [
            loss(weight(i) * F.col("rating") + (1 - weight(i)) * F.col("market")).alias(f"_{i}") for i in range(steps + 1)
        ]
        tried = scored.join(bounds, list(SEASON)).groupBy(*SEASON, "low", "high").agg(*blends)
        best = F.array_min(F.array(*[F.struct(F.col(f"_{i}").alias("loss"), F.lit(i).alias("step"), weight(i).alias("weight")) for i in range(steps + 1)]))
        step = (F.col("high") - F.col("low")) / steps
        bounds = tried.withColumn("best", best).select(
            *SEASON, "best",
            F.greatest(F.col("best.weight") - step, F.lit(0.0)).alias("low"), F.least(F.col("best.weight") + step, F.lit(1.0)).alias("high"),
        )
    return totals.join(bounds, list(SEASON)).select(
        *SEASON, "matches", "margin", "rating_loss", "market_loss",
        F.least("best.loss", "rating_loss", "market_loss").alias("blend_loss"), F.col("best.weight").alias("rating_weight"),
    )
