"""Match order and ordering helpers shared by every stateful job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Natural key of a match, and the order in which every stateful job replays
# a league: date, then home team, then away team, by code point.
MATCH_KEY = ("league", "match_date", "home_team", "away_team")
MATCH_ORDER = ("match_date", "home_team", "away_team")


def order_struct() -> Column:
    """A struct that sorts rows of a league in match order (for max_by / min_by)."""
    return F.struct(*[F.col(c) for c in MATCH_ORDER])


def epoch_micros(column: str) -> Column:
    """Microseconds since 1970 of a zone-less timestamp column, whatever the session zone.

    Built from the day number and the time-of-day fields, which a zone-less
    timestamp carries as written, so no zone conversion takes part.
    """
    ts = F.col(column)
    day = F.unix_date(F.to_date(ts)).cast("long")
    clock = F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60
    seconds = F.date_part(F.lit("SECOND"), ts) * F.lit(1000000)
    return day * F.lit(86400000000) + clock * F.lit(1000000) + seconds.cast("long")


def epoch_seconds(column: str) -> Column:
    """Whole seconds since 1970 of a zone-less timestamp column, whatever the session zone."""
    return F.floor(epoch_micros(column) / F.lit(1000000)).cast("long")


def ntz_literal(moment) -> Column:
    """A zone-less timestamp literal from a naive ``datetime``, independent of any zone setting."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def instant_to_utc_ntz(column: str) -> Column:
    """A zoned instant (TIMESTAMP) as its UTC wall-clock time without zone."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros(`{column}`), TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def from_epoch_seconds(column: str) -> Column:
    """Epoch seconds as a UTC wall-clock timestamp without zone, whatever the session zone."""
    return F.expr(f"timestampadd(SECOND, `{column}`, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
