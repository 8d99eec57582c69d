"""The fixture list document the match report reads: a JSON array per league."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.order import epoch_seconds

FIXTURE_ITEM_TYPE = "array<struct<id:bigint,timestamp:bigint,home:string,away:string>>"


def fixture_list_documents(fixtures: DataFrame) -> DataFrame:
    """Per league: fixture count and a JSON array of {id, timestamp, home, away} by kickoff then id."""
    seconds = epoch_seconds("kickoff")
    item = F.struct(
        F.col("kickoff").alias("k"),
        F.col("fixture_id").alias("i"),
        F.struct(
            F.col("fixture_id").alias("id"),
            seconds.alias("timestamp"),
            F.col("home").alias("home"),
            F.col("away").alias("away"),
        ).alias("doc"),
    )
    ordered = F.array_sort(F.collect_list(item))
    return fixtures.groupBy("league").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.to_json(F.transform(ordered, lambda x: x["doc"])).alias("fixtures_json"),
    )


def read_fixture_list(spark: SparkSession, path: str) -> DataFrame:
    """Read fixture list documents back into one row per fixture."""
    docs = spark.read.text(path)
    items = docs.select(F.explode(F.from_json(F.col("value"), FIXTURE_ITEM_TYPE)).alias("f"))
    return items.select("f.*")
