"""The season store: landed result rows, latest copy per file, partitioned by league and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_season_store(rows: DataFrame, path: str) -> None:
    """Overwrite only the (league, season) partitions present in ``rows``.

    Dynamic partition overwrite replaces a season whole, so landing a file again
    or rerunning the job leaves every other season untouched. A season's rows
    come together first, so that it has one file, or a few if it is large.
    """
    (
        rows.hint("rebalance", "league", "season").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("league", "season")
        .parquet(path)
    )


def read_season_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store; filters on league or season prune partitions."""
    return spark.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace a rebuilt table whole, so that a partition which the result no longer has disappears.

    A partition's rows come together, or in a few parts if it is large, so that the table has few files.
    """
    rows = df.hint("rebalance", *partition_cols) if partition_cols else df
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
