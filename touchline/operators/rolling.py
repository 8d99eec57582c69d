"""Rolling team form at one venue, from past matches only.

A team's home form uses its previous home matches, its away form its previous
away matches, in match order within the league. The current match is
excluded, windows count matches rather than days, and they cross seasons. A
mean is null unless every one of the ``n`` previous values is present.

All home-side windows share one partitioning (league, home_team) and all
away-side windows another, so a whole feature set costs two shuffles, or none
if the rows already lie by rating pool: a pool holds all matches of its teams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.labels import both_teams_scored
from touchline.operators.order import MATCH_KEY, MATCH_ORDER

SIDES = ("home", "away")
# Columns that tell apart teams of one name.
WITHIN = ("league",)


def venue_window(side: str, n: int, within: tuple[str, ...] = WITHIN):
    """The previous ``n`` matches of the side's team at that venue, current one excluded."""
    return (
        Window.partitionBy(*within, f"{side}_team")
        .orderBy(*MATCH_ORDER)
        .rowsBetween(-n, -1)
    )


def _trailing(x: Column, side: str, n: int, within: tuple[str, ...]) -> Column:
    """Mean over the previous ``n`` venue matches, null unless all ``n`` values exist."""
    w = venue_window(side, n, within)
    return F.when(F.count(x).over(w) == n, F.avg(x).over(w))


def shots_on_target_avg(side: str, n: int = 5, within: tuple[str, ...] = WITHIN) -> Column:
    return _trailing(F.col(f"{side}_sot"), side, n, within)


def goals_avg(side: str, n: int = 10, within: tuple[str, ...] = WITHIN) -> Column:
    return _trailing(F.col(f"{side}_goals"), side, n, within)


def corners_avg(side: str, n: int = 10, within: tuple[str, ...] = WITHIN) -> Column:
    return _trailing(F.col(f"{side}_corners"), side, n, within)


def shot_efficiency(side: str, n: int = 10, within: tuple[str, ...] = WITHIN) -> Column:
    """Ratio of means: mean goals over mean shots, a zero shot mean taken as 1."""
    shots = _trailing(F.col(f"{side}_shots"), side, n, within)
    return goals_avg(side, n, within) / F.when(shots == 0, F.lit(1.0)).otherwise(shots)


def btts_rate(side: str, n: int = 10, within: tuple[str, ...] = WITHIN) -> Column:
    """Share of the previous ``n`` matches in which both sides scored."""
    btts = both_teams_scored(F.col("home_goals"), F.col("away_goals"))
    return _trailing(btts, side, n, within)


def with_side_features(df: DataFrame, features: dict[str, tuple], within: tuple[str, ...] = WITHIN) -> DataFrame:
    """Add features computed per side; home-side columns first so each side is one window pass.

    ``features`` maps an output stem such as 'sot_avg' to a function of
    (side, n, within) returning a Column; columns are named '<side>_<stem>'.
    """
    out = df
    for side in SIDES:
        cols = [fn(side, size, within).alias(f"{side}_{stem}") for stem, (fn, size) in features.items()]
        out = out.select("*", *cols)
    return out


BASIC_FORM = {"sot_avg": (shots_on_target_avg, 5)}
MARKET_FORM = {
    "goals_avg": (goals_avg, 10),
    "corners_avg": (corners_avg, 10),
    "shot_eff": (shot_efficiency, 10),
    "btts_rate": (btts_rate, 10),
}


def rolling(matches: DataFrame, stem: str, fn, n: int) -> DataFrame:
    """One rolling feature for both sides, keyed by match; no row is dropped."""
    return with_side_features(matches, {stem: (fn, n)}).select(
        *MATCH_KEY, f"home_{stem}", f"away_{stem}"
    )
