"""Team-level views: match log, universe, league summaries and form snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.order import MATCH_KEY, MATCH_ORDER, order_struct

FORM_FIELDS = ("goals", "corners", "eff", "btts")
FORM_SOURCE = {"goals": "goals_avg", "corners": "corners_avg", "eff": "shot_eff", "btts": "btts_rate"}


def team_match_log(matches: DataFrame) -> DataFrame:
    """One row per team and match, from that team's point of view."""
    home = F.struct(
        F.col("home_team").alias("team"),
        F.lit("home").alias("venue"),
        F.col("away_team").alias("opponent"),
        F.col("home_goals").alias("goals_for"),
        F.col("away_goals").alias("goals_against"),
    )
    away = F.struct(
        F.col("away_team").alias("team"),
        F.lit("away").alias("venue"),
        F.col("home_team").alias("opponent"),
        F.col("away_goals").alias("goals_for"),
        F.col("home_goals").alias("goals_against"),
    )
    return matches.select("league", "match_date", "result", F.inline(F.array(home, away))).select(
        "league", "match_date", "team", "venue", "opponent", "goals_for", "goals_against", "result"
    )


def team_universe(matches: DataFrame) -> DataFrame:
    """Every team of every league, how often it played at each venue, and when."""
    log = team_match_log(matches)
    return log.groupBy("league", "team").agg(
        F.count(F.when(F.col("venue") == "home", 1)).alias("home_matches"),
        F.count(F.when(F.col("venue") == "away", 1)).alias("away_matches"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def league_summary(matches: DataFrame) -> DataFrame:
    """Per league: matches, distinct home teams, distinct teams, seasons and date range.

    Distinct teams are counted on a per-(league, team) pre-aggregate, so the
    distinct count never needs all of a league's rows in one place.
    """
    base = matches.groupBy("league").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("home_team").alias("home_teams"),
        F.count_distinct("season").alias("seasons"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )
    teams = (
        matches.select("league", F.explode(F.array("home_team", "away_team")).alias("team"))
        .distinct()
        .groupBy("league")
        .agg(F.count(F.lit(1)).alias("teams"))
    )
    return base.join(teams, "league").select(
        "league", "matches", "home_teams", "teams", "seasons", "first_date", "last_date"
    )


def approx_league_summary(matches: DataFrame, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Per league: exact match count, a HyperLogLog team count and an approximate median total.

    One pass of mergeable sketches: each task builds partial sketches that are
    combined after the shuffle, so no league's rows are ever gathered in one place.
    """
    total = F.col("home_goals") + F.col("away_goals")
    home = F.struct(F.col("home_team").alias("team"), F.lit(1).alias("is_match"), total.alias("total"))
    away = F.struct(
        F.col("away_team").alias("team"), F.lit(0).alias("is_match"), F.lit(None).cast("int").alias("total")
    )
    sides = matches.select("league", F.inline(F.array(home, away)))
    return sides.groupBy("league").agg(
        F.sum("is_match").cast("bigint").alias("matches"),
        F.approx_count_distinct("team", rsd).cast("bigint").alias("approx_teams"),
        F.percentile_approx("total", 0.5, accuracy).cast("int").alias("approx_median_goals"),
    )


def form_sides(market_features: DataFrame) -> DataFrame:
    """Each feature row twice, once per side, with that side's four form averages."""

    def side(venue: str):
        return F.struct(
            F.col(f"{venue}_team").alias("team"),
            F.lit(venue).alias("venue"),
            *[F.col(f"{venue}_{FORM_SOURCE[f]}").alias(f) for f in FORM_FIELDS],
        )

    return market_features.select(
        "league", *MATCH_ORDER, F.inline(F.array(side("home"), side("away")))
    )


def team_form_snapshot(market_features: DataFrame) -> DataFrame:
    """Each team's form from its latest complete feature row, at whichever venue that was.

    The values are pre-match averages, so that latest match itself is not in them.
    """
    sides = form_sides(market_features)
    latest = sides.groupBy("league", "team").agg(
        F.max_by(F.struct(*FORM_FIELDS, F.col("match_date").alias("as_of"), "venue"), order_struct()).alias("s")
    )
    return latest.select("league", "team", *[F.col(f"s.{f}").alias(f) for f in FORM_FIELDS],
                         F.col("s.as_of").alias("as_of"), F.col("s.venue").alias("venue"))


def venue_form_snapshot(market_features: DataFrame) -> DataFrame:
    """Each team's latest form at home and, separately, away, from its own side of the row."""
    sides = form_sides(market_features)
    latest = sides.groupBy("league", "team", "venue").agg(
        F.max_by(F.struct(*FORM_FIELDS, F.col("match_date").alias("as_of")), order_struct()).alias("s")
    )
    return latest.select("league", "team", "venue", *[F.col(f"s.{f}").alias(f) for f in FORM_FIELDS],
                         F.col("s.as_of").alias("as_of"))


def match_sequence(matches: DataFrame) -> DataFrame:
    """Number each league's matches 1..n in replay order."""
    from touchline.operators.features import league_positions

    return league_positions(matches.select(*MATCH_KEY)).select(*MATCH_KEY, "seq")


def league_table(matches: DataFrame) -> DataFrame:
    """Season standings per league: record, goals, points (3 a win, 1 a draw) and position.

    Only matches with a result code 'H', 'D' or 'A' count; a missing goal count
    adds nothing. Positions rank points, then goal difference, then goals
    scored, then team name, within one league and season.
    """
    played = matches.where(F.col("result").isin("H", "D", "A"))
    hg, ag = F.coalesce("home_goals", F.lit(0)), F.coalesce("away_goals", F.lit(0))

    def side(team, gf, ga, win, loss):
        return F.struct(
            F.col(team).alias("team"),
            F.when(F.col("result") == win, 1).otherwise(0).alias("won"),
            F.when(F.col("result") == "D", 1).otherwise(0).alias("drawn"),
            F.when(F.col("result") == loss, 1).otherwise(0).alias("lost"),
            gf.alias("goals_for"),
            ga.alias("goals_against"),
        )

    rows = played.select(
        "league", "season", F.inline(F.array(side("home_team", hg, ag, "H", "A"), side("away_team", ag, hg, "A", "H")))
    )
    table = rows.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("won").cast("bigint").alias("won"),
        F.sum("drawn").cast("bigint").alias("drawn"),
        F.sum("lost").cast("bigint").alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
    )
    table = table.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", F.col("won") * 3 + F.col("drawn")
    )
    from pyspark.sql import Window

    order = Window.partitionBy("league", "season").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(), F.col("team").asc()
    )
    return table.withColumn("position", F.row_number().over(order).cast("int")).select(
        "league", "season", "position", "team", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_diff", "points",
    )


def team_matches(matches: DataFrame, team_list: DataFrame) -> DataFrame:
    """Matches in which any team of ``team_list`` (league, team) played, on either side.

    Two left joins against the one-row-per-team list, each broadcast by adaptive
    execution when small, keep every match once; there is no OR join.
    """
    listed = team_list.select("league", "team").distinct()
    home = listed.select("league", F.col("team").alias("home_team"), F.lit(True).alias("_home_listed"))
    away = listed.select("league", F.col("team").alias("away_team"), F.lit(True).alias("_away_listed"))
    joined = matches.join(home, ["league", "home_team"], "left").join(away, ["league", "away_team"], "left")
    kept = joined.where(F.col("_home_listed").isNotNull() | F.col("_away_listed").isNotNull())
    return kept.select(*matches.columns)


def home_advantage(matches: DataFrame) -> DataFrame:
    """Per league and season: how often the home side won, drew and lost, and by how much.

    Shares count matches with result 'H', 'D' or 'A'; the mean goal difference
    (home minus away) uses matches with both scores.
    """
    decided = F.col("result").isin("H", "D", "A")
    diff = F.col("home_goals") - F.col("away_goals")
    return matches.groupBy("league", "season").agg(
        F.count(F.when(decided, 1)).alias("matches"),
        (F.count(F.when(F.col("result") == "H", 1)) / F.count(F.when(decided, 1))).alias("home_win_share"),
        (F.count(F.when(F.col("result") == "D", 1)) / F.count(F.when(decided, 1))).alias("draw_share"),
        (F.count(F.when(F.col("result") == "A", 1)) / F.count(F.when(decided, 1))).alias("away_win_share"),
        F.avg(diff.cast("double")).alias("mean_goal_diff"),
    ).where(F.col("matches") > 0)


def pool_summary(matches: DataFrame, pools: DataFrame) -> DataFrame:
    """Per league and rating pool: its teams and matches."""
    home_pool = pools.select("league", F.col("team").alias("home_team"), "pool")
    per_match = matches.join(home_pool, ["league", "home_team"], "inner").groupBy("league", "pool").agg(
        F.count(F.lit(1)).alias("matches")
    )
    teams = (
        matches.select("league", F.explode(F.array("home_team", "away_team")).alias("team"))
        .distinct()
        .join(pools, ["league", "team"], "inner")
        .groupBy("league", "pool")
        .agg(F.count(F.lit(1)).alias("teams"))
    )
    return teams.join(per_match, ["league", "pool"], "inner").select("league", "pool", "teams", "matches")
