"""Access to the landed input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_RESULTS = "match_results"
FEED_PAYLOADS = "feed_payloads"
SCHEDULE_ROWS = "schedule_rows"
QUOTES = "quotes"
TEAM_ALIASES = "team_aliases"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
