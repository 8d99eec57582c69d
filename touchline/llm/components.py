"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir


def _star(pairs: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest neighbour."""
    if both_ways:
        pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = pairs.join(least, "a")
    if both_ways:
        tied = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return tied.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Node and root (the smallest node reachable) for every node of links (a, b) that is not its own root.

    Links have no direction; repeated links and links of a node with itself
    change nothing, and links with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        mark = tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == before or not mark[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        pairs = _star(_star(pairs, True), False).checkpoint()
