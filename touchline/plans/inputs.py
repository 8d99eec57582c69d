"""Shared stages of the jobs, each built lazily from the landed tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import aliases, elo, features, fixtures, quotes, standardize, teams
from touchline.operators.order import MATCH_KEY
from touchline.operators.rolling import BASIC_FORM, MARKET_FORM
from touchline.session import scratch_path
from touchline.sources import feed, schedule
from touchline.sources.tables import FEED_PAYLOADS, MATCH_RESULTS, QUOTES, SCHEDULE_ROWS, TEAM_ALIASES, read_table


# Matches are sorted several times in one task, for the pick, both sides' form and the replay.
# So many of them fit in its memory at once; in larger partitions every sort spills.
ROWS_PER_PARTITION = 250_000


def raw_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MATCH_RESULTS)


def season_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest copy of every landed season file."""
    return standardize.latest_copies(raw_results(spark, data_dir))


def match_partitions(spark: SparkSession, data_dir: str) -> int | None:
    """Partitions to deal matches over, from the number of landed rows, or None where the session's number is enough."""
    needed = -(-raw_results(spark, data_dir).count() // ROWS_PER_PARTITION)
    return needed if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def matches(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Standardized matches; repeated lines need no separate pass, as the
    natural-key pick collapses identical rows anyway."""
    partitions = partitions or match_partitions(spark, data_dir)
    return standardize.standardize_matches(standardize.latest_copy_rows(raw_results(spark, data_dir)), partitions)


def rating_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent rating pools per league, from the standardized names of every landed row.

    Rows that later fail cleaning can only merge pools, which keeps replays exact.
    """
    from touchline.functions.names import normalize_team

    raw = raw_results(spark, data_dir)
    pairs = raw.select(
        "league",
        normalize_team(F.col("home_team")).alias("home_team"),
        normalize_team(F.col("away_team")).alias("away_team"),
    )
    return elo.rating_pools(pairs)


def history(spark: SparkSession, data_dir: str, carry=()) -> DataFrame:
    partitions = match_partitions(spark, data_dir)
    return elo.replay_elo(matches(spark, data_dir, partitions), carry=carry, partitions=partitions, pools=rating_pools(spark, data_dir))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return elo.current_ratings(history(spark, data_dir))


def rated_matches(spark: SparkSession, data_dir: str, form: dict | None = None) -> DataFrame:
    """Matches with their pre-match ratings, and rolling form if asked for, from one replay carrying the match columns."""
    partitions = match_partitions(spark, data_dir)
    return features.rate_matches(matches(spark, data_dir, partitions), rating_pools(spark, data_dir), form, partitions)


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.market_feature_matrix(rated_matches(spark, data_dir, MARKET_FORM))


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.basic_feature_matrix(rated_matches(spark, data_dir, BASIC_FORM))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.team_form_snapshot(market_features(spark, data_dir))


def fixture_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_fixtures(read_table(spark, data_dir, FEED_PAYLOADS))


def open_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.open_fixtures(fixture_list(spark, data_dir))


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.latest_quotes(read_table(spark, data_dir, QUOTES), fixture_list(spark, data_dir))


def open_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prices of open fixtures; quotes of all others are left out before prices are picked."""
    listed = open_fixtures(spark, data_dir)
    rows = read_table(spark, data_dir, QUOTES).join(listed.select("fixture_id"), "fixture_id", "left_semi")
    return quotes.latest_quotes(rows, listed)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result below the checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_rated_matches(spark: SparkSession, data_dir: str, form: dict | None = None) -> DataFrame:
    """Rated matches replayed once and stored, for jobs that need both ratings and form."""
    return stored(rated_matches(spark, data_dir, form), "rated_matches")


def stored_matches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The match key and these columns of the standardized matches, built once and stored, for jobs that read them several times."""
    return stored(matches(spark, data_dir).select(*MATCH_KEY, *columns), "matches")


def rating_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixtures.rating_probabilities(open_fixtures(spark, data_dir), ratings(spark, data_dir))


def schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each schedule's latest copy, with their league and both names as home and away."""
    rows = schedule.latest_schedule_rows(read_table(spark, data_dir, SCHEDULE_ROWS))
    return rows.withColumnsRenamed({"home_team": "home", "away_team": "away"}).withColumn(
        "league", aliases.schedule_league(F.col("schedule_file"))
    )


def with_played_teams(spark: SparkSession, data_dir: str, listed: DataFrame, played: DataFrame) -> DataFrame:
    """Fixtures with the teams that their names stand for, known from the matches ``played``.

    A team is rated exactly if it has played, so no replay is needed to tell.
    """
    known = teams.team_universe(played).select("league", "team", F.lit(elo.INITIAL_RATING).alias("elo"))
    names = aliases.resolve_names(aliases.both_sides(listed), read_table(spark, data_dir, TEAM_ALIASES), known)
    return aliases.with_teams(listed, names).drop("home_elo", "away_elo")


def team_names(spark: SparkSession, data_dir: str, *sources: DataFrame) -> DataFrame:
    """The teams that the names in ``sources`` (rows with league, home and away) stand for."""
    names = aliases.both_sides(sources[0])
    for rows in sources[1:]:
        names = names.unionByName(aliases.both_sides(rows))
    return aliases.resolve_names(names, read_table(spark, data_dir, TEAM_ALIASES), ratings(spark, data_dir))
