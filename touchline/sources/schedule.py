"""Landed season schedule files: latest copy per file, kickoff parsing, the horizon filter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.order import ntz_literal
from touchline.sources.feed import OPEN_FROM

# Schedule kickoffs are written day first with a 24-hour clock.
SCHEDULE_KICKOFF = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def latest_schedule_rows(rows: DataFrame) -> DataFrame:
    """Per schedule_file only the copy with the greatest fetched_at, each line once."""
    newest = rows.groupBy("schedule_file").agg(F.max("fetched_at").alias("fetched_at"))
    kept = rows.join(newest, ["schedule_file", "fetched_at"], "left_semi")
    return kept.dropDuplicates(["schedule_file", "fetched_at", "line_no"])


def schedule_kickoff(raw):
    """Parse 'dd/mm/yyyy HH:MM' as a zone-less time; 'TBC', other text and impossible values give null."""
    iso = F.regexp_replace(raw, SCHEDULE_KICKOFF, "$3-$2-$1 $4:$5:00")
    return F.when(raw.rlike(SCHEDULE_KICKOFF), iso).try_cast("timestamp_ntz")


def schedule_fixtures(
    rows: DataFrame, as_of: dt.datetime = OPEN_FROM, days: int = 3
) -> DataFrame:
    """Schedule fixtures kicking off within ``days`` of the clock, both ends inclusive."""
    latest = latest_schedule_rows(rows)
    start = ntz_literal(as_of)
    end = ntz_literal(as_of + dt.timedelta(days=days))
    out = latest.select(
        "schedule_file",
        "match_number",
        schedule_kickoff(F.col("date_raw")).alias("kickoff"),
        F.col("home_team").alias("home"),
        F.col("away_team").alias("away"),
    ).where(F.col("kickoff").between(start, end))
    return out.dropDuplicates(["schedule_file", "match_number"])


def with_kickoff(rows: DataFrame, as_of: dt.datetime = OPEN_FROM) -> DataFrame:
    """Latest-copy rows that kick off at or after the clock, one per schedule and match number."""
    timed = rows.withColumn("kickoff", schedule_kickoff(F.col("date_raw"))).where(F.col("kickoff") >= ntz_literal(as_of))
    return timed.dropDuplicates(["schedule_file", "match_number"])
