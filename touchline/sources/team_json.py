"""Team JSON documents: one object per league keyed by team name (ratings or form).

Export groups a league's team rows into one map; a league has a bounded
number of teams, and the document per league is the product itself. Loading
parses the object back into rows with ``from_json`` and ``explode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.teams import FORM_FIELDS

RATINGS_TYPE = "map<string,double>"
FORM_TYPE = "map<string,struct<goals:double,corners:double,eff:double,btts:double>>"


def _per_league_object(df: DataFrame, value, name: str) -> DataFrame:
    entries = F.array_sort(F.collect_list(F.struct(F.col("team"), value.alias("value"))))
    return df.groupBy("league").agg(
        F.count(F.lit(1)).alias("teams"), F.to_json(F.map_from_entries(entries)).alias(name)
    )


def ratings_json(ratings: DataFrame) -> DataFrame:
    """Per league: number of rated teams and the JSON object team -> elo."""
    return _per_league_object(ratings, F.col("elo"), "ratings_json")


def form_json(form: DataFrame) -> DataFrame:
    """Per league: number of snapshot rows and the JSON object team -> {goals, corners, eff, btts}."""
    return _per_league_object(form, F.struct(*[F.col(f) for f in FORM_FIELDS]), "form_json")


def write_league_documents(df: DataFrame, column: str, path: str) -> None:
    """Write one text document per league under ``path/league=<code>/``."""
    df.select("league", column).write.mode("overwrite").partitionBy("league").text(path)


def read_league_documents(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read documents written by :func:`write_league_documents` back as (league, column)."""
    return spark.read.text(path).withColumnRenamed("value", column).select("league", column)


def ratings_rows(docs: DataFrame) -> DataFrame:
    """(league, team, elo) from per-league ratings objects."""
    return docs.select(
        "league", F.explode(F.from_json(F.col("ratings_json"), RATINGS_TYPE)).alias("team", "elo")
    )


def form_rows(docs: DataFrame) -> DataFrame:
    """(league, team, goals, corners, eff, btts) from per-league form objects."""
    exploded = docs.select(
        "league", F.explode(F.from_json(F.col("form_json"), FORM_TYPE)).alias("team", "f")
    )
    return exploded.select("league", "team", *[F.col(f"f.{c}").alias(c) for c in FORM_FIELDS])


def load_team_json(rating_docs: DataFrame, form_docs: DataFrame) -> DataFrame:
    """Ratings with form attached (null where a team has no form entry), as pricing tools load them."""
    return ratings_rows(rating_docs).join(form_rows(form_docs), ["league", "team"], "left")
