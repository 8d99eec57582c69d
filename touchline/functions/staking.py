"""Betting arithmetic: edge, Kelly stake, double chance, draw-no-bet, confidence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BANKROLL = 100.0


def betting_edge(p: Column, odds: Column) -> Column:
    """Expected profit per unit staked: p * odds - 1."""
    return p * odds - F.lit(1.0)


def kelly_fraction(p: Column, odds: Column) -> Column:
    """Growth-optimal share of the bankroll, (b * p - (1 - p)) / b with b = odds - 1.

    Null unless odds exceed 1, so no division by zero can occur.
    """
    b = odds - F.lit(1.0)
    return F.when(odds > F.lit(1.0), (b * p - (F.lit(1.0) - p)) / b)


def kelly_stake(
    p: Column, odds: Column, divisor: float, bankroll: float = BANKROLL, floor: float | None = None
) -> Column:
    """Fractional Kelly stake in money, ``kelly / divisor * bankroll``, raised to ``floor`` if given."""
    b = odds - F.lit(1.0)
    raw = F.when(
        odds > F.lit(1.0), (b * p - (F.lit(1.0) - p)) / b / F.lit(divisor) * F.lit(bankroll)
    )
    if floor is None:
        return raw
    return F.when(raw.isNotNull(), F.greatest(raw, F.lit(floor)))


def double_chance(p_home: Column, p_draw: Column, p_away: Column) -> tuple[Column, Column]:
    """(p_1x, p_x2): home-or-draw and away-or-draw."""
    return p_home + p_draw, p_away + p_draw


def draw_no_bet(p_home: Column, p_away: Column) -> tuple[Column, Column]:
    """Win probabilities with the draw refunded: each divided by p_home + p_away."""
    total = p_home + p_away
    return F.try_divide(p_home, total), F.try_divide(p_away, total)


def outcome_confidence(p_home: Column, p_draw: Column, p_away: Column) -> tuple[Column, Column]:
    """(win_confidence, confidence): the larger win probability, and the largest of all three."""
    return F.greatest(p_home, p_away), F.greatest(p_home, p_draw, p_away)


def null_nan(c: Column) -> Column:
    """Turn NaN into null, so that no NaN ever passes a comparison gate."""
    return F.nanvl(c, F.lit(None).cast("double"))
