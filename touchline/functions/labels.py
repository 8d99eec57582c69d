"""Training labels of a match: result, goals, both teams to score and corners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_result_lenient(result: Column) -> Column:
    """2 for 'H', 1 for 'D', 0 for anything else (null and unknown codes included)."""
    return F.when(result == "H", 2).when(result == "D", 1).otherwise(0).cast("int")


def label_result_strict(result: Column) -> Column:
    """2 for 'H', 1 for 'D', 0 for 'A', null for anything else."""
    return F.when(result == "H", 2).when(result == "D", 1).when(result == "A", 0).cast("int")


def label_over_goals(home_goals: Column, away_goals: Column, line: float = 2.5) -> Column:
    """1 if the goal total exceeds the line; a missing score gives 0."""
    return F.when(home_goals + away_goals > F.lit(line), 1).otherwise(0).cast("int")


def both_teams_scored(home_goals: Column, away_goals: Column) -> Column:
    """1 if both sides scored; a missing score gives 0."""
    return F.when((home_goals > 0) & (away_goals > 0), 1).otherwise(0).cast("int")


def label_over_corners(home_corners: Column, away_corners: Column, line: float = 9.5) -> Column:
    """1 if the corner total exceeds the line; a missing count gives 0."""
    return F.when(home_corners + away_corners > F.lit(line), 1).otherwise(0).cast("int")
