"""Backtests of the rating-only strategy and calibration of rating probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.ratings import outcome_probabilities
from touchline.functions.staking import BANKROLL, betting_edge, kelly_stake
from touchline.operators.order import MATCH_KEY


def historical_value_bets(rated: DataFrame, bankroll: float = BANKROLL) -> DataFrame:
    """Past home wins priced above the rating probability, with quarter Kelly stakes and profit.

    ``rated`` holds matches with their pre-match ratings (see ``rate_matches``).
    """
    p = outcome_probabilities(F.col("home_elo"), F.col("away_elo"))[0]
    odds = F.col("odds_home")
    b = odds - F.lit(1.0)
    priced = rated.where(odds.isNotNull() & ~F.isnan(odds) & (odds > 1.0)).select(
        *MATCH_KEY,
        "season",
        p.alias("p"),
        "odds_home",
        ((b * p - (F.lit(1.0) - p)) / b / F.lit(4.0) * F.lit(bankroll)).alias("stake"),
        F.coalesce(F.col("result") == "H", F.lit(False)).alias("won"),
    )
    kept = priced.where(F.col("stake") > 0)
    profit = F.when(F.col("won"), F.col("stake") * (F.col("odds_home") - F.lit(1.0))).otherwise(-F.col("stake"))
    return kept.select("*", profit.alias("profit"))


def backtest_profit(bets: DataFrame) -> DataFrame:
    """Per league and season: bets, money staked, profit and return on stake."""
    return bets.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("bets"),
        F.sum("stake").alias("staked"),
        F.sum("profit").alias("profit"),
    ).withColumn("roi", F.col("profit") / F.col("staked"))


def rating_calibration(rated: DataFrame) -> DataFrame:
    """Pre-match probabilities against outcomes in ten bands of the home-win probability."""
    rated = rated.where(F.col("result").isin("H", "D", "A"))
    p_home, p_draw, _ = outcome_probabilities(F.col("home_elo"), F.col("away_elo"))
    banded = rated.select(
        F.floor(F.lit(10.0) * p_home).cast("int").alias("bucket"),
        p_home.alias("p_home"),
        p_draw.alias("p_draw"),
        (F.col("result") == "H").cast("double").alias("home_win"),
        (F.col("result") == "D").cast("double").alias("draw"),
    )
    return banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("p_home").alias("mean_p_home"),
        F.avg("home_win").alias("home_win_share"),
        F.avg("p_draw").alias("mean_p_draw"),
        F.avg("draw").alias("draw_share"),
    )


def bankroll_history(bets: DataFrame, bankroll: float = BANKROLL) -> DataFrame:
    """Each season's bankroll day by day when wins and losses change what the next day can stake.

    ``bets`` is the output of :func:`historical_value_bets`. A bet stakes its
    share of the balance at the start of its day; shares that sum to more than
    the whole balance are scaled down to it. A day thus multiplies the balance
    by a factor that doesn't depend on earlier days, so the balance is a running
    product over a season's days.
    """
    share = F.col("stake") / F.lit(bankroll)
    gain = F.when(F.col("won"), F.col("odds_home") - F.lit(1.0)).otherwise(F.lit(-1.0))
    days = bets.groupBy("league", "season", "match_date").agg(
        F.count(F.lit(1)).alias("bets"), F.sum(share).alias("share"), F.sum(share * gain).alias("gain")
    )
    scale = F.greatest("share", F.lit(1.0))
    days = days.select("league", "season", "match_date", "bets", (F.col("share") / scale).alias("share"), (F.col("gain") / scale).alias("gain"))
    season = Window.partitionBy("league", "season").orderBy("match_date")
    before = season.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("start", F.lit(bankroll) * F.coalesce(F.product(F.lit(1.0) + F.col("gain")).over(before), F.lit(1.0)))
    days = days.withColumn("profit", F.col("start") * F.col("gain")).withColumn("balance", F.col("start") + F.col("profit"))
    highest = F.greatest(F.max("balance").over(season), F.lit(bankroll))
    return days.select(
        "league", "season", "match_date", "bets", (F.col("start") * F.col("share")).alias("staked"), "profit", "balance",
        (F.lit(1.0) - F.col("balance") / highest).alias("drawdown"),
    )


def model_bets(scored: DataFrame, bankroll: float = BANKROLL) -> DataFrame:
    """Past matches with a home price above 1 and a forecast ``p``: the value strategy's stake and what came of it.

    The stake is a quarter of Kelly's, 0.20 at least, if the edge exceeds 5%; without one, stake and profit are null.
    """
    rows = scored.where(F.col("odds_home") > 1.0).withColumn("edge", betting_edge(F.col("p"), F.col("odds_home")))
    stake = F.when(F.col("edge") > 0.05, kelly_stake(F.col("p"), F.col("odds_home"), 4.0, bankroll, 0.20))
    rows = rows.withColumn("stake", stake).withColumn("won", F.coalesce(F.col("result") == "H", F.lit(False)))
    profit = F.when(F.col("won"), F.col("stake") * (F.col("odds_home") - 1.0)).otherwise(-F.col("stake"))
    return rows.select(*MATCH_KEY, "season", "model_year", "p", "odds_home", "edge", "stake", "won", profit.alias("profit"))
