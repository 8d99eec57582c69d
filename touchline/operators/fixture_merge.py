"""One fixture list from two sources that name teams differently and may disagree on kickoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.aliases import with_teams

PAIR = ("league", "home", "away")


def _earliest(rows: DataFrame, names: DataFrame, *values: str) -> DataFrame:
    """One row per league and pair of teams, unresolved names as written: the earliest kickoff, ties by ``values``."""
    teams = [F.coalesce(f"{side}_resolved", side).alias(side) for side in ("home", "away")]
    rows = with_teams(rows, names).select("league", *teams, F.struct("kickoff", *values).alias("f"))
    return rows.groupBy(*PAIR).agg(F.min("f").alias("f"))


def merge_fixtures(feed: DataFrame, schedule: DataFrame, names: DataFrame) -> DataFrame:
    """Fixtures of the feed and of the schedules side by side, one row per league and pair of teams.

    The feed's kickoff counts where both have one; ``moved`` marks those that
    differ. ``names`` is the output of ``aliases.resolve_names`` for both.
    """
    left = _earliest(feed, names, "fixture_id").withColumnRenamed("f", "feed")
    right = _earliest(schedule, names, "schedule_file", "match_number").withColumnRenamed("f", "schedule")
    both = left.join(right, list(PAIR), "full")
    source = F.when(F.col("feed").isNull(), "schedule").when(F.col("schedule").isNull(), "feed").otherwise("both")
    return both.select(
        *PAIR,
        F.coalesce("feed.kickoff", "schedule.kickoff").alias("kickoff"),
        source.alias("source"),
        F.coalesce(F.col("feed.kickoff") != F.col("schedule.kickoff"), F.lit(False)).alias("moved"),
        F.col("feed.fixture_id").alias("fixture_id"),
        F.col("schedule.schedule_file").alias("schedule_file"),
        F.col("schedule.match_number").alias("match_number"),
    )
