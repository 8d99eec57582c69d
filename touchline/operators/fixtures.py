"""Open fixtures joined to team tables: validation, rating and form lookups, aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.ratings import INITIAL_RATING, outcome_probabilities
from touchline.functions.staking import double_chance, draw_no_bet, outcome_confidence
from touchline.operators.teams import FORM_FIELDS

# Form assumed for a team without a snapshot: goals, corners, shot efficiency
# and both-score rate.
DEFAULT_FORM = {"goals": 1.3, "corners": 4.8, "eff": 0.10, "btts": 0.52}

FIXTURE_ID_COLUMNS = ("fixture_id", "league", "home", "away")


def _side_lookup(table: DataFrame, side: str, value_cols: dict[str, str]) -> DataFrame:
    """A team table renamed for one fixture side, keyed by (league, side name)."""
    return table.select(
        "league",
        F.col("team").alias(side),
        F.lit(True).alias(f"_{side}_found"),
        *[F.col(src).alias(dst) for src, dst in value_cols.items()],
    )


def with_side_values(
    fixtures: DataFrame, table: DataFrame, value_cols: dict[str, str]
) -> DataFrame:
    """Left-join a per-(league, team) table to both sides of every fixture.

    ``value_cols`` maps a table column to a stem; output columns are
    'home_<stem>' and 'away_<stem>', with '_home_found' / '_away_found' flags.
    Team tables have one row per team; adaptive execution broadcasts them when
    their measured size allows and falls back to a sort-merge join otherwise.
    """
    out = fixtures
    for side in ("home", "away"):
        lookup = _side_lookup(table, side, {src: f"{side}_{dst}" for src, dst in value_cols.items()})
        out = out.join(lookup, ["league", side], "left")
    return out.withColumn("_home_found", F.coalesce("_home_found", F.lit(False))).withColumn(
        "_away_found", F.coalesce("_away_found", F.lit(False))
    )


def with_ratings(fixtures: DataFrame, ratings: DataFrame) -> DataFrame:
    """Both current ratings (null when a side is unrated) and the found flags."""
    return with_side_values(fixtures, ratings, {"elo": "elo"})


def validate_fixture_teams(fixtures: DataFrame, ratings: DataFrame) -> DataFrame:
    """Whether both sides are rated, and which side is not: 'home', 'away' or 'both'."""
    rated = with_ratings(fixtures.select(*FIXTURE_ID_COLUMNS), ratings)
    h, a = F.col("_home_found"), F.col("_away_found")
    missing = F.when(~h & ~a, F.lit("both")).when(~h, F.lit("home")).when(~a, F.lit("away"))
    return rated.select(*FIXTURE_ID_COLUMNS, (h & a).alias("known"), missing.alias("missing"))


def fixture_ratings(fixtures: DataFrame, ratings: DataFrame, default: float = INITIAL_RATING) -> DataFrame:
    """Both current ratings, falling back to the starting rating, with fallback flags."""
    rated = with_ratings(fixtures.select(*FIXTURE_ID_COLUMNS), ratings)
    return rated.select(
        *FIXTURE_ID_COLUMNS,
        F.coalesce("home_elo", F.lit(default)).alias("home_elo"),
        F.coalesce("away_elo", F.lit(default)).alias("away_elo"),
        (~F.col("_home_found")).alias("home_default"),
        (~F.col("_away_found")).alias("away_default"),
    )


def fixture_form(fixtures: DataFrame, form: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Both sides' latest form whatever venue it was taken at, fixed defaults when absent."""
    defaults = defaults or DEFAULT_FORM
    joined = with_side_values(fixtures.select(*FIXTURE_ID_COLUMNS), form, {f: f for f in FORM_FIELDS})
    cols = [
        F.coalesce(F.col(f"{side}_{f}"), F.lit(float(defaults[f]))).alias(f"{side}_{f}")
        for side in ("home", "away")
        for f in FORM_FIELDS
    ]
    used = ~(F.col("_home_found") & F.col("_away_found"))
    return joined.select(*FIXTURE_ID_COLUMNS, *cols, used.alias("used_default"))


def fixture_features(fixtures: DataFrame, ratings: DataFrame, form: DataFrame) -> DataFrame:
    """The ten market features of every fixture from current ratings and latest form, and whether any is a default."""
    both = fixture_ratings(fixtures, ratings).join(fixture_form(fixtures, form).drop("league", "home", "away"), "fixture_id")
    stems = {"goals": "goals_avg", "corners": "corners_avg", "eff": "shot_eff", "btts": "btts_rate"}
    return both.select(
        *FIXTURE_ID_COLUMNS,
        "home_elo",
        "away_elo",
        (F.col("home_default") | F.col("away_default") | F.col("used_default")).alias("used_default"),
        *[F.col(f"{side}_{f}").alias(f"{side}_{stem}") for f, stem in stems.items() for side in ("home", "away")],
    )


def rating_probabilities(fixtures: DataFrame, ratings: DataFrame) -> DataFrame:
    """Home, draw and away probabilities for fixtures whose two teams are both rated."""
    rated = with_ratings(fixtures.select(*FIXTURE_ID_COLUMNS), ratings).where(
        F.col("_home_found") & F.col("_away_found")
    )
    p_home, p_draw, p_away = outcome_probabilities(F.col("home_elo"), F.col("away_elo"))
    return rated.select(
        *FIXTURE_ID_COLUMNS,
        "home_elo",
        "away_elo",
        p_home.alias("p_home"),
        p_draw.alias("p_draw"),
        p_away.alias("p_away"),
    )


def derived_markets(probabilities: DataFrame) -> DataFrame:
    """Double chance, draw-no-bet and confidence figures from outcome probabilities."""
    ph, pd_, pa = F.col("p_home"), F.col("p_draw"), F.col("p_away")
    p_1x, p_x2 = double_chance(ph, pd_, pa)
    dnb_h, dnb_a = draw_no_bet(ph, pa)
    win, conf = outcome_confidence(ph, pd_, pa)
    return probabilities.select(
        "fixture_id",
        p_1x.alias("p_1x"),
        p_x2.alias("p_x2"),
        dnb_h.alias("dnb_home"),
        dnb_a.alias("dnb_away"),
        win.alias("win_confidence"),
        conf.alias("confidence"),
    )


def latest_aliases(aliases: DataFrame) -> DataFrame:
    """Per (league, alias) the team of the latest-added entry, ties to the greatest team."""
    return aliases.groupBy("league", "alias").agg(
        F.max_by(F.col("team"), F.struct("added_at", "team")).alias("team")
    )


def resolve_team_aliases(fixtures: DataFrame, aliases: DataFrame, ratings: DataFrame) -> DataFrame:
    """Map each fixture side's feed name to a rated name: 'exact', 'alias' or 'none'."""
    sides = fixtures.select(
        "fixture_id",
        "league",
        F.inline(
            F.array(
                F.struct(F.lit("home").alias("side"), F.col("home").alias("feed_name")),
                F.struct(F.lit("away").alias("side"), F.col("away").alias("feed_name")),
            )
        ),
    )
    rated = ratings.select("league", "team", F.lit(True).alias("_rated"))
    exact = rated.select("league", F.col("team").alias("feed_name"), F.col("_rated").alias("_exact"))
    alias = latest_aliases(aliases).select(
        "league", F.col("alias").alias("feed_name"), F.col("team").alias("_alias_team")
    )
    step = sides.join(exact, ["league", "feed_name"], "left").join(alias, ["league", "feed_name"], "left")
    how = F.when(F.col("_exact"), F.lit("exact")).when(F.col("_alias_team").isNotNull(), F.lit("alias")).otherwise(
        F.lit("none")
    )
    team = F.when(F.col("_exact"), F.col("feed_name")).otherwise(F.col("_alias_team"))
    resolved = step.select("fixture_id", "league", "side", "feed_name", team.alias("team"), how.alias("how"))
    known = resolved.join(rated, ["league", "team"], "left")
    return known.select(
        "fixture_id", "side", "feed_name", "team", "how", F.coalesce("_rated", F.lit(False)).alias("known")
    )
