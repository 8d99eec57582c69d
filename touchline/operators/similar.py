"""Past matches that looked most like a coming fixture."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.features import MARKET_FEATURES

NEIGHBOURS = 50
# Past matches that a task compares at once, about; a larger league is split among tasks.
BLOCK_ROWS = 200_000
LABELS = ("label_result", "label_goals", "label_btts", "label_corners")


def _nearest(k: int, names: tuple[str, ...], labels: tuple[str, ...], cells: int = 4_000_000):
    """A function from a league's fixtures and some of its past matches to each fixture's ``k`` nearest of them."""

    def nearest(fixtures: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(fixtures) and len(rows):
            spread = fixtures[[f"_s_{c}" for c in names]].iloc[0].to_numpy(float)
            wanted = fixtures[[f"_f_{c}" for c in names]].to_numpy(float)
            values = rows[list(names)].to_numpy(float)
            counts = ~np.isnan(wanted / spread)
            # Squared distances from one matrix product find the candidates;
            # ``slack`` is more than its rounding can be off.
            middle, unit = values.mean(0), np.where(np.isnan(spread), 1.0, spread)
            x, f = (values - middle) / unit, np.where(counts, (wanted - middle) / unit, 0.0)
            terms = np.hstack([x * x, x]).T
            squares = (f * f).sum(1)
            slack = 1e-12 * (1 + squares + (x * x).sum(1).max())
            keep = min(k, len(rows))
            width = max(1, cells // len(rows))
            for start in range(0, len(fixtures), width):
                part = slice(start, start + width)
                near = np.hstack([counts[part], -2 * f[part]]) @ terms
                limit = np.partition(near, keep - 1, axis=1)[:, keep - 1] + slack[part]
                at, row = np.nonzero(near <= limit[:, None])
                total = np.zeros(len(at))
                for c in range(len(names)):
                    step = (values[row, c] - wanted[at + start, c]) / spread[c]
                    total += np.where(np.isnan(step), 0.0, step * step)
                hits = rows[["day", "home_team", "away_team", *labels]].iloc[row].reset_index(drop=True)
                hits.insert(0, "fixture_id", fixtures["fixture_id"].to_numpy()[at + start])
                hits.insert(1, "distance", np.sqrt(total))
                hits = hits.sort_values(["fixture_id", "distance", "day", "home_team", "away_team"], ascending=[True, True, False, True, True])
                found.append(hits.groupby("fixture_id").head(k))
        columns = ["fixture_id", "distance", "day", "home_team", "away_team", *labels]
        return pd.concat(found) if found else pd.DataFrame(columns=columns)

    return nearest


def similar_matches(fixtures: DataFrame, rows: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """What happened in the ``k`` past matches of its league nearest to each fixture.

    ``fixtures`` has fixture_id, league and the market features; ``rows`` is the
    market feature matrix. Differences are measured in standard deviations of
    the league, and a feature with a single value there is left out. Equally
    distant matches go by later date, then home and away team. A league without
    rows gives 0 similar matches and no shares.

    Each fixture meets the rows of its own league only. A league's rows are
    compared in blocks, each of which hands on its ``k`` nearest rows per fixture.
    """
    spread = rows.groupBy("league").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).cast("int").alias("blocks"),
        *[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(f"_s_{c}") for c in MARKET_FEATURES],
    )
    wanted = fixtures.join(spread, "league").select(
        "fixture_id", "league", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        *[F.col(f"_s_{c}") for c in MARKET_FEATURES], *[F.col(c).cast("double").alias(f"_f_{c}") for c in MARKET_FEATURES],
    )
    # One row per league with fixtures.
    blocks = spread.select("league", "blocks").join(fixtures.select("league").distinct(), "league", "left_semi")
    dealt = rows.join(F.broadcast(blocks), "league").select(
        "league", F.pmod(F.xxhash64("match_date", "home_team", "away_team"), F.col("blocks")).cast("int").alias("block"),
        F.unix_date("match_date").alias("day"), "home_team", "away_team", *MARKET_FEATURES, *LABELS,
    )
    pairs = wanted.groupBy("league", "block").cogroup(dealt.groupBy("league", "block")).applyInPandas(
        _nearest(k, MARKET_FEATURES, LABELS),
        f"fixture_id {fixtures.schema['fixture_id'].dataType.simpleString()}, distance double, day int, home_team string, away_team string, "
        + ", ".join(f"{c} int" for c in LABELS),
    )
    nearest = Window.partitionBy("fixture_id").orderBy("distance", F.desc("day"), "home_team", "away_team")
    near = pairs.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k)

    def share(column: str, value: int):
        return F.avg((F.col(column) == value).cast("double"))

    found = near.groupBy("fixture_id").agg(
        F.count(F.lit(1)).alias("similar"), F.max("distance").alias("farthest"),
        share("label_result", 2).alias("home_share"), share("label_result", 1).alias("draw_share"), share("label_result", 0).alias("away_share"),
        share("label_goals", 1).alias("goals_share"), share("label_btts", 1).alias("btts_share"), share("label_corners", 1).alias("corners_share"),
    )
    return fixtures.select("fixture_id", "league").join(found, "fixture_id", "left").withColumn("similar", F.coalesce("similar", F.lit(0)).cast("long"))
