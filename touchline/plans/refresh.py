"""Season refresh: land a new copy of a season, then rebuild everything that depends on it.

One Spark application replaces the season in the store, then rebuilds the
matches, the rating history and current ratings, the market feature table,
the four market forests and the team form snapshot, writing each table
before the next stage reads it back, so every stage starts from stored data
rather than a long lineage. The basic forest is not rebuilt here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import elo, features, standardize, teams
from touchline.plans.modelling import _fit_market_models
from touchline.sources import team_json
from touchline.sources.model_store import save_models
from touchline.sources.season_store import write_partitioned
from touchline.streaming.jobs import upsert_season_rows


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the tables a refresh maintains."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _stage(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write one stage and read it back with its own schema, so an empty stage still reads."""
    write_partitioned(df, path, *partition_cols)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def refresh_season(spark: SparkSession, landed: DataFrame, warehouse: Warehouse, train: bool = True) -> DataFrame:
    """Land new copies of result files and rebuild the derived tables.

    A newer copy replaces that file's rows; an older one changes nothing, and
    other files of the season stay as they are.

    Returns one row per league with the rebuilt table sizes: matches, rated
    teams, market feature rows and teams with a form record. Errors propagate;
    a failed stage leaves earlier tables written and later ones untouched.
    """
    store = warehouse.path("season_store")
    upsert_season_rows(landed, store, ("league", "season"))

    stored = spark.read.schema(landed.schema).parquet(store).select(*landed.columns)
    matches = _stage(standardize.standardize_matches(stored), warehouse.path("matches"), "league", "season")

    rated = _stage(features.rate_matches(matches, pools=elo.rating_pools(matches)), warehouse.path("rated_matches"), "league")
    history = rated.select(*elo.MATCH_KEY, "home_elo", "away_elo", "delta")

    ratings = _stage(elo.current_ratings(history), warehouse.path("ratings"), "league")
    team_json.write_league_documents(team_json.ratings_json(ratings), "ratings_json", warehouse.path("ratings_json"))

    market = _stage(features.market_feature_matrix(rated), warehouse.path("market_features"), "league")

    if train:
        save_models(_fit_market_models(market), warehouse.path("models"))

    form = _stage(teams.team_form_snapshot(market), warehouse.path("team_form"), "league")
    team_json.write_league_documents(team_json.form_json(form), "form_json", warehouse.path("form_json"))

    sizes = [
        matches.groupBy("league").agg(F.count(F.lit(1)).alias("matches")),
        ratings.groupBy("league").agg(F.count(F.lit(1)).alias("rated_teams")),
        market.groupBy("league").agg(F.count(F.lit(1)).alias("feature_rows")),
        form.groupBy("league").agg(F.count(F.lit(1)).alias("form_teams")),
    ]
    out = sizes[0]
    for s in sizes[1:]:
        out = out.join(s, "league", "left")
    return out.select(
        "league",
        F.col("matches").cast("bigint"),
        F.col("rated_teams").cast("bigint"),
        F.coalesce("feature_rows", F.lit(0)).cast("bigint").alias("feature_rows"),
        F.coalesce("form_teams", F.lit(0)).cast("bigint").alias("form_teams"),
    )
