"""Periods in which the best prices across bookmakers guarantee a profit whoever wins."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.order import epoch_micros
from touchline.operators.quotes import valid_quotes

OUTCOMES = ("W1", "X", "W2")
# A cost this close to 1 counts as no profit.
MARGIN = 1e-9


def _sweep(outcomes: tuple[str, ...], margin: float):
    """A fold over price changes sorted by fixture and time; it holds one fixture's standing prices at a time."""

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fixture = instant = kickoff = period = None
        standing: dict[str, dict[str, float]] = {}
        found: list[tuple] = []

        def settle() -> None:
            """Judge the prices that stand once every change of the current instant is in."""
            nonlocal period
            best = [max(standing[o].values(), default=0.0) for o in outcomes]
            cost = sum(1 / odds for odds in best) if all(best) else 1.0
            if cost < 1 - margin:
                period = period or [fixture, instant, *best, 0.0]
                period[-1] = max(period[-1], 1 / cost - 1)
            elif period:
                close(instant)

        def close(end: int | None) -> None:
            nonlocal period
            found.append((*period, end))
            period = None

        def finish() -> None:
            if fixture is not None:
                settle()
                if period:
                    close(kickoff)

        columns = ["fixture_id", "started", *outcomes, "profit", "ended"]
        for pdf in batches:
            rows = zip(*(pdf[c].to_numpy(dtype=object) for c in ("fixture_id", "at", "kickoff_at", "market", "bookmaker", "odds")), strict=True)
            for row_fixture, at, row_kickoff, market, bookmaker, odds in rows:
                if row_fixture != fixture:
                    finish()
                    fixture, instant = row_fixture, at
                    kickoff = None if pd.isna(row_kickoff) else int(row_kickoff)
                    standing = {o: {} for o in outcomes}
                elif at != instant:
                    settle()
                    instant = at
                standing[market][bookmaker] = odds
            yield pd.DataFrame(found, columns=columns).astype({"ended": "Int64"})
            found.clear()
        finish()
        yield pd.DataFrame(found, columns=columns).astype({"ended": "Int64"})

    return sweep


def arbitrage_windows(quotes: DataFrame, fixtures: DataFrame, margin: float = MARGIN) -> DataFrame:
    """One row per fixture and unbroken period of sure profit on its 1X2 markets.

    A bookmaker's price stands until its next valid quote for the same fixture
    and market, at most until kickoff; of several at one instant the highest
    counts. ``ended_at`` is null where no later quote ends the period and the
    kickoff is unknown. ``profit`` is the period's highest return on a stake
    spread over the three outcomes; the odds are the best ones at its start.

    The changes of a fixture are sorted by the JVM and read as a stream, so a
    task holds one price per bookmaker and outcome, however many quotes there are.
    """
    changes = valid_quotes(quotes.where(F.col("market").isin(*OUTCOMES)), fixtures).select(
        "fixture_id", "market", "bookmaker", "odds", epoch_micros("quoted_at").alias("at"), epoch_micros("kickoff").alias("kickoff_at")
    )
    partitions = int(quotes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Odds come last: the highest of one instant overwrites the others.
    ordered = changes.repartition(partitions, "fixture_id").sortWithinPartitions("fixture_id", "at", "market", "bookmaker", "odds")
    periods = ordered.mapInPandas(
        _sweep(OUTCOMES, margin), "fixture_id long, started long, W1 double, X double, W2 double, profit double, ended long"
    )

    def moment(column: str):
        return F.expr(f"timestampadd(MICROSECOND, {column}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")

    return periods.select(
        "fixture_id", moment("started").alias("started_at"), moment("ended").alias("ended_at"),
        F.col("W1").alias("odds_home"), F.col("X").alias("odds_draw"), F.col("W2").alias("odds_away"), "profit",
    )
