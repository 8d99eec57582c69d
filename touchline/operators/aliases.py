"""Team names of feeds and schedules matched to the names that result files use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.fixtures import latest_aliases

PIECE = 3
SUGGESTIONS = 3


def schedule_league(schedule_file: Column) -> Column:
    """League code in a schedule's path: upper-cased, between 'schedules/' and the next '-'."""
    return F.upper(F.regexp_extract(schedule_file, "schedules/([^-]*)-", 1))


def resolve_names(names: DataFrame, aliases: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct (league, name) with the ``team`` it stands for, null if unknown, and that team's ``elo``, null if unrated.

    A rated name stands for itself; otherwise the league's latest alias entry counts.
    """
    names = names.select("league", "name").where("name is not null").distinct()
    rated = ratings.select("league", F.col("team").alias("name"), F.col("elo").alias("_own_elo"))
    known = latest_aliases(aliases).select("league", F.col("alias").alias("name"), F.col("team").alias("_alias"))
    found = names.join(rated, ["league", "name"], "left").join(known, ["league", "name"], "left")
    found = found.select("league", "name", F.when(F.col("_own_elo").isNotNull(), F.col("name")).otherwise(F.col("_alias")).alias("team"))
    return found.join(ratings.select("league", "team", "elo"), ["league", "team"], "left").select("league", "name", "team", "elo")


def with_teams(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Add home_resolved, home_elo, away_resolved and away_elo from :func:`resolve_names` to rows with league, home and away."""
    for side in ("home", "away"):
        rows = rows.join(
            names.select("league", F.col("name").alias(side), F.col("team").alias(f"{side}_resolved"), F.col("elo").alias(f"{side}_elo")),
            ["league", side],
            "left",
        )
    return rows


def both_sides(rows: DataFrame) -> DataFrame:
    """League and name of both sides of fixtures."""
    return rows.select("league", F.explode(F.array("home", "away")).alias("name"))


def _pieces(name: Column) -> Column:
    """Distinct runs of three characters of a lower-cased name, or the whole name if it is shorter."""
    text = F.lower(name)
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE))))


def suggest_teams(unknown: DataFrame, universe: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The k teams of its league whose spelling is most like each unknown (league, name).

    Teams are found through an inverted index of three-character pieces, so only
    those that share a piece with the name are compared. ``score`` is the pieces
    in common over the smaller of both counts; ties go to the team with more
    matches, then the smaller name.
    """
    names = unknown.select("league", "name", _pieces(F.col("name")).alias("pieces"))
    names = names.select("league", "name", F.size("pieces").alias("_name_pieces"), F.explode("pieces").alias("piece"))
    teams = universe.select("league", "team", (F.col("home_matches") + F.col("away_matches")).alias("matches"), _pieces(F.col("team")).alias("pieces"))
    teams = teams.select("league", "team", "matches", F.size("pieces").alias("_team_pieces"), F.explode("pieces").alias("piece"))
    shared = names.join(teams, ["league", "piece"]).groupBy("league", "name", "team", "matches", "_name_pieces", "_team_pieces").count()
    scored = shared.withColumn("score", F.col("count") / F.least("_name_pieces", "_team_pieces"))
    best = Window.partitionBy("league", "name").orderBy(F.desc("score"), F.desc("matches"), "team")
    return scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select(
        "league", "name", "rank", "team", "score", "matches"
    )
