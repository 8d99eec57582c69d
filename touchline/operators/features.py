"""Training tables: match labels, the basic and market feature matrices, the time split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.labels import (
    both_teams_scored,
    label_over_corners,
    label_over_goals,
    label_result_lenient,
    label_result_strict,
)
from touchline.operators.elo import in_pools, replay_elo
from touchline.operators.order import MATCH_KEY
from touchline.operators.rolling import BASIC_FORM, MARKET_FORM, SIDES, with_side_features
from touchline.operators.standardize import ODDS_COLUMNS, STAT_COLUMNS

MATCH_BODY = (*MATCH_KEY, *STAT_COLUMNS, *ODDS_COLUMNS)
BASIC_FEATURES = ("home_elo", "away_elo", "home_sot_avg", "away_sot_avg")
MARKET_FEATURES = (
    "home_elo",
    "away_elo",
    "home_goals_avg",
    "away_goals_avg",
    "home_corners_avg",
    "away_corners_avg",
    "home_shot_eff",
    "away_shot_eff",
    "home_btts_rate",
    "away_btts_rate",
)
MARKET_LABELS = ("label_result", "label_goals", "label_btts", "label_corners")


def match_labels(matches: DataFrame) -> DataFrame:
    """The lenient and strict result labels and the three binary market labels."""
    hg, ag = F.col("home_goals"), F.col("away_goals")
    return matches.select(
        *MATCH_KEY,
        label_result_lenient(F.col("result")).alias("label_lenient"),
        label_result_strict(F.col("result")).alias("label_strict"),
        label_over_goals(hg, ag).alias("label_goals"),
        both_teams_scored(hg, ag).alias("label_btts"),
        label_over_corners(F.col("home_corners"), F.col("away_corners")).alias("label_corners"),
    )


def form_columns(form: dict[str, tuple]) -> list[str]:
    return [f"{side}_{stem}" for side in SIDES for stem in form]


def rate_matches(
    matches: DataFrame, pools: DataFrame | None = None, form: dict[str, tuple] | None = None, partitions: int | None = None
) -> DataFrame:
    """Matches with both pre-match ratings, from one Elo replay that carries the match columns.

    Carrying the columns through the replay avoids joining the ratings back on
    the match key, and the standardized matches are computed only once. With
    ``form`` (such as ``MARKET_FORM``; needs ``pools``) the rows also get these
    rolling averages, computed where the replay reads them, without a shuffle of their own.
    """
    carry = ("season", *STAT_COLUMNS, *ODDS_COLUMNS)
    if form:
        matches = with_side_features(in_pools(matches, pools, partitions), form, ("league", "_pool"))
        carry += tuple(form_columns(form))
    return replay_elo(matches, carry=carry, partitions=partitions, pools=pools)


def _with_form(rated: DataFrame, form: dict[str, tuple], *carry: str) -> DataFrame:
    """Rated matches with the rolling averages of ``form``, which :func:`rate_matches` may have added already."""
    columns = form_columns(form)
    if set(columns) <= set(rated.columns):
        return rated.select(*MATCH_BODY, *carry, "home_elo", "away_elo", *columns)
    return with_side_features(rated.select(*MATCH_BODY, *carry, "home_elo", "away_elo"), form)


def basic_feature_matrix(rated: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Pre-match ratings, five-match venue shots-on-target means and the lenient 1X2 label.

    ``rated`` is the output of :func:`rate_matches`. Windows are computed before
    any row is dropped; rows with a null anywhere are dropped afterwards, so
    dropped rows still feed later windows. ``carry`` names further columns to keep.
    """
    featured = _with_form(rated, BASIC_FORM, *carry)
    out = featured.select(
        *MATCH_BODY,
        "home_elo",
        "away_elo",
        "home_sot_avg",
        "away_sot_avg",
        label_result_lenient(F.col("result")).alias("label_result"),
        *carry,
    )
    return out.dropna("any")


def market_feature_matrix(rated: DataFrame) -> DataFrame:
    """Ten pre-match features over ten-match venue windows and four market labels."""
    featured = _with_form(rated, MARKET_FORM)
    hg, ag = F.col("home_goals"), F.col("away_goals")
    out = featured.select(
        *MATCH_BODY,
        *MARKET_FEATURES,
        label_result_strict(F.col("result")).alias("label_result"),
        label_over_goals(hg, ag).alias("label_goals"),
        both_teams_scored(hg, ag).alias("label_btts"),
        label_over_corners(F.col("home_corners"), F.col("away_corners")).alias("label_corners"),
    )
    return out.dropna("any")


def league_positions(df: DataFrame) -> DataFrame:
    """Add ``seq`` (1..n in match order within the league) and ``league_rows`` (n).

    A whole-league window would put a league, however large, in one task. The
    position is instead split into the rows on earlier days, from a prefix sum
    over the small per-day count table, plus the rank within the day, which
    is a window over one (league, day) group only.
    """
    days = df.groupBy("league", "match_date").agg(F.count(F.lit(1)).alias("day_rows"))
    before = Window.partitionBy("league").orderBy("match_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = days.select(
        "league",
        "match_date",
        F.coalesce(F.sum("day_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("day_rows").over(Window.partitionBy("league")).alias("league_rows"),
    )
    within = Window.partitionBy("league", "match_date").orderBy("home_team", "away_team")
    return (
        df.join(days, ["league", "match_date"], "inner")
        .withColumn("seq", (F.col("rows_before") + F.row_number().over(within)).cast("bigint"))
        .drop("rows_before")
    )


def chronological_split(df: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Add ``split``: per league the first floor(fraction * n) rows in match order train.

    Never sampled at random: the split is by position in match order.
    """
    positioned = league_positions(df)
    cut = F.floor(F.col("league_rows") * F.lit(fraction))
    return positioned.withColumn(
        "split", F.when(F.col("seq") <= cut, F.lit("train")).otherwise(F.lit("test"))
    ).drop("seq", "league_rows")
