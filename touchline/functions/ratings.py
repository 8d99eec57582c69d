"""Elo arithmetic and rating-based outcome probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elo settings: update factor, home advantage in rating points, starting rating.
K_FACTOR = 20.0
HOME_ADVANTAGE = 55.0
INITIAL_RATING = 1500.0
# Rating gap that separates a win from a draw in the outcome model.
DRAW_MARGIN = 85.0


def expected_score(rating: Column, opponent: Column) -> Column:
    """Expected score of a side: 1 / (1 + 10^((opponent - rating) / 400))."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (opponent - rating) / F.lit(400.0)))


def match_score(result: Column) -> Column:
    """Home side's score: 1 for 'H', 0 for 'A', 0.5 for anything else, null included."""
    return F.when(result == "H", F.lit(1.0)).when(result == "A", F.lit(0.0)).otherwise(F.lit(0.5))


def home_win_probability(
    home_elo: Column, away_elo: Column, adv: float = HOME_ADVANTAGE, margin: float = DRAW_MARGIN
) -> Column:
    d = home_elo + F.lit(adv) - away_elo
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.lit(margin) - d) / F.lit(400.0)))


def away_win_probability(
    home_elo: Column, away_elo: Column, adv: float = HOME_ADVANTAGE, margin: float = DRAW_MARGIN
) -> Column:
    d = home_elo + F.lit(adv) - away_elo
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.lit(margin) + d) / F.lit(400.0)))


def outcome_probabilities(home_elo: Column, away_elo: Column) -> tuple[Column, Column, Column]:
    """(p_home, p_draw, p_away) from two ratings; the draw takes what the wins leave."""
    p_home = home_win_probability(home_elo, away_elo)
    p_away = away_win_probability(home_elo, away_elo)
    return p_home, F.lit(1.0) - p_home - p_away, p_away
