"""Past fixtures linked to their results, and the bets on them settled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.aliases import with_teams


def settle_markets(fixtures: DataFrame, prices: DataFrame, matches: DataFrame, names: DataFrame) -> DataFrame:
    """Outcome and profit per unit staked of every priced market of past fixtures.

    A fixture's match is the one of its league and kickoff day between the teams
    that its two names stand for (see ``aliases.resolve_names``). ``outcome`` is
    'no_match' if results hold none, 'void' if a number that the market needs is
    missing, else 'won' or 'lost'.
    """
    results = matches.select(
        "league", "match_date", F.col("home_team").alias("home_resolved"), F.col("away_team").alias("away_resolved"),
        F.col("home_goals").alias("h"), F.col("away_goals").alias("a"), (F.col("home_corners") + F.col("away_corners")).alias("corners"),
        F.lit(True).alias("_found"),
    )
    linked = with_teams(fixtures.select("fixture_id", "league", "home", "away", F.to_date("kickoff").alias("match_date")), names)
    linked = linked.join(results, ["league", "match_date", "home_resolved", "away_resolved"], "left")
    h, a = F.col("h"), F.col("a")
    wins = {
        "W1": h > a, "X": h == a, "W2": h < a, "1X": h >= a, "X2": h <= a,
        "O2.5": h + a > 2.5, "BTTS": F.when(h.isNotNull() & a.isNotNull(), (h > 0) & (a > 0)), "C9.5": F.col("corners") > 9.5,
    }
    won = F.coalesce(*[F.when(F.col("market") == market, win) for market, win in wins.items()])
    priced = prices.select("fixture_id", "market", "odds").join(linked, "fixture_id").withColumn("won", won)
    outcome = F.when(F.col("_found").isNull(), "no_match").when(F.col("won").isNull(), "void").when(F.col("won"), "won").otherwise("lost")
    profit = F.when(F.col("outcome") == "won", F.col("odds") - 1).when(F.col("outcome") == "lost", -1.0).when(F.col("outcome") == "void", 0.0)
    return priced.select("fixture_id", "market", "league", "odds", outcome.alias("outcome")).withColumn("profit", profit)
