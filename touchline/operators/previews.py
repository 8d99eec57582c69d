"""Past meetings, latest results and rest days of the teams of coming fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.order import MATCH_ORDER

RUN = 5
SIDES = ("home", "away")


def _latest_results(fixtures: DataFrame, matches: DataFrame, run: int) -> DataFrame:
    """Per fixture both teams' latest results as letters, latest first, and the days since the latest match."""
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_resolved").alias("team")) for side in SIDES])
    wanted = fixtures.select("fixture_id", "league", "day", F.inline(sides))
    result = F.col("result")
    drawn = F.when(result == "D", "D").otherwise("-")
    own = F.array(
        F.struct(F.col("home_team").alias("team"), F.when(result == "H", "W").when(result == "A", "L").otherwise(drawn).alias("letter")),
        F.struct(F.col("away_team").alias("team"), F.when(result == "A", "W").when(result == "H", "L").otherwise(drawn).alias("letter")),
    )
    # A team listed against itself has played one match, not two.
    own = F.when(F.col("home_team") == F.col("away_team"), F.slice(own, 1, 1)).otherwise(own)
    log = matches.select("league", *MATCH_ORDER, F.inline(own))
    latest = Window.partitionBy("fixture_id", "side").orderBy(*[F.desc(c) for c in MATCH_ORDER])
    rows = wanted.join(log, ["league", "team"]).where(F.col("match_date") < F.col("day"))
    rows = rows.withColumn("place", F.row_number().over(latest)).where(F.col("place") <= run)
    letters = F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda r: r["letter"])
    runs = rows.groupBy("fixture_id", "side").agg(
        F.array_join(letters, "").alias("run"), F.min(F.date_diff("day", "match_date")).alias("rest")
    )
    return runs.groupBy("fixture_id").agg(
        *[F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}") for c in ("run", "rest") for side in SIDES]
    )


def _meetings(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Per fixture the matches between its two teams, whoever was at home, and how they ended for each."""
    pair = {"low": F.least, "high": F.greatest}
    wanted = fixtures.where("home_resolved is not null and away_resolved is not null").select(
        "fixture_id", "league", "day", "home_resolved", *[f("home_resolved", "away_resolved").alias(name) for name, f in pair.items()]
    )
    met = matches.select("league", "match_date", "home_team", "result", *[f("home_team", "away_team").alias(name) for name, f in pair.items()])
    rows = wanted.join(met, ["league", "low", "high"]).where(F.col("match_date") < F.col("day"))
    same_ground = F.col("home_team") == F.col("home_resolved")
    return rows.groupBy("fixture_id").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("result") == F.when(same_ground, "H").otherwise("A")).alias("home_wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == F.when(same_ground, "A").otherwise("H")).alias("away_wins"),
    )


def match_previews(fixtures: DataFrame, matches: DataFrame, run: int = RUN) -> DataFrame:
    """One row per fixture, from the matches of its league before the day of its kickoff.

    ``fixtures`` has fixture_id, league, home, away, kickoff and the teams that
    both names stand for (see ``aliases.with_teams``). ``home_run`` and
    ``away_run`` show up to ``run`` latest results from the team's own view: W,
    D, L, or '-' for a match without a result. A team that is unknown or has not
    played has an empty run and no rest days.
    """
    listed = fixtures.withColumn("day", F.to_date("kickoff"))
    rows = listed.join(_meetings(listed, matches), "fixture_id", "left").join(_latest_results(listed, matches, run), "fixture_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("meetings", "home_wins", "draws", "away_wins")]
    runs = [F.coalesce(c, F.lit("")).alias(c) for c in ("home_run", "away_run")]
    return rows.select("fixture_id", "league", "home", "away", *counts, *runs, "home_rest", "away_rest")
