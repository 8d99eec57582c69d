"""Spellings that split one team's history, and matches with each team under one name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """A name in lower case and composed Unicode form, with every run of white space as one space."""

    def plain(names: pd.Series) -> pd.Series:
        return names.map(lambda text: re.sub("[ \t\n]+", " ", unicodedata.normalize("NFC", text.lower())))

    return F.pandas_udf(plain, "string")(name)


def team_spellings(universe: DataFrame) -> DataFrame:
    """Every team name of a league with its uses, the name its team goes by, and whether that league has second spellings.

    ``universe`` is the output of ``teams.team_universe``, one row per name. A
    team goes by its most used spelling, ties to the smallest.
    """
    names = universe.select("league", F.col("team").alias("spelling"), (F.col("home_matches") + F.col("away_matches")).alias("uses"))
    names = names.withColumn("_plain", plain_name(F.col("spelling")))
    one_team = Window.partitionBy("league", "_plain").orderBy(F.desc("uses"), "spelling")
    names = names.withColumn("team", F.first("spelling").over(one_team))
    split = F.max(F.col("team") != F.col("spelling")).over(Window.partitionBy("league"))
    return names.select("league", "spelling", "team", "uses", split.alias("split_league"))


def under_one_name(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """Rows with home_team and away_team replaced by the names their teams go by."""
    columns = rows.columns
    for side in ("home_team", "away_team"):
        names = spellings.where("team <> spelling").select("league", F.col("spelling").alias(side), F.col("team").alias("_team"))
        # Second spellings are few; sent to every executor, they spare a shuffle of all rows.
        rows = rows.join(F.broadcast(names), ["league", side], "left").withColumn(side, F.coalesce("_team", side)).drop("_team")
    return rows.select(*columns)


def merged_ratings(spellings: DataFrame, ratings: DataFrame, merged: DataFrame) -> DataFrame:
    """Per spelling its own rating and that of its team once all spellings count as one.

    ``merged`` holds ratings of the leagues that have second spellings; all others keep theirs.
    """
    own = ratings.select("league", F.col("team").alias("spelling"), F.col("elo").alias("split_elo"))
    rows = spellings.join(own, ["league", "spelling"], "left").join(merged.select("league", "team", "elo"), ["league", "team"], "left")
    return rows.select("league", "spelling", "team", "uses", "split_elo", F.coalesce("elo", "split_elo").alias("elo"))
