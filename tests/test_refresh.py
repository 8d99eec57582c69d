import datetime as dt
from touchline.sources.season_store import write_partitioned, write_season_store


def _history(spark, wh):
    return {(r["match_date"], r["home_team"], r["away_team"]): (r["home_elo"], r["away_elo"])
            for r in spark.read.parquet(wh.path("rated_matches")).collect()}


def test_a_season_is_one_file_however_many_tasks_held_its_rows(spark, scratch):
    rows = spark.range(0, 400, numPartitions=8).selectExpr("id", "concat('L', id % 5) AS league", "'2020-2021' AS season")
    write_season_store(rows, f"{scratch}/store")
    write_partitioned(rows, f"{scratch}/table", "league", "season")
    for table in ("store", "table"):
        stored = spark.read.parquet(f"{scratch}/{table}")
        assert (stored.count(), len(stored.inputFiles())) == (400, 5)
