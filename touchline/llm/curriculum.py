"""Mixing sources along a curriculum: how much each source gives, and when in training.

Every source has a schedule, its sampling weight over training time. The
schedule's integral gives the source's share of all words. Cumulative demand,
inverted, gives the moment at which each of its documents is due, and sorting
by that moment gives the training order. Running totals within a source are
summed over hash ranges first, so that no source, however large, passes
through one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.text import row_key
from touchline.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of words in a text, null counting as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def dealt_schedules(docs: DataFrame, patterns: list[list[float]]) -> DataFrame:
    """Deal schedules to the sources of ``docs`` in turn, by code point with the null source last."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.array(*[F.array(*[F.lit(float(w)) for w in p]) for p in patterns])
    return docs.select("source").distinct().select("source", dealt[number % len(patterns)].alias("weights"))


def _running_integral(weights: Column) -> Column:
    """Integral of a schedule from the start to each of its points, linear between points."""
    step = F.lit(1.0) / F.greatest(F.size(weights) - 1, F.lit(1))
    later = F.slice(weights, 2, F.greatest(F.size(weights) - 1, F.lit(0)))
    areas = F.zip_with(later, F.slice(weights, 1, F.size(later)), lambda b, a: (a + b) / 2 * step)
    return F.aggregate(areas, F.array(F.lit(0.0)), lambda done, area: F.concat(done, F.array(F.element_at(done, -1) + area)))


def _moment(share: Column) -> Column:
    """The time by which a source has given ``share`` of its words: its running integral inverted."""
    due = share * F.element_at("integral", -1)
    at = F.greatest(F.lit(1), F.least(F.size("weights") - 1, F.size(F.filter("integral", lambda x: x <= due))))
    low, high, step = F.element_at("weights", at), F.element_at("weights", at + 1), F.lit(1.0) / (F.size("weights") - 1)
    rest = due - F.element_at("integral", at)
    root = F.sqrt(F.greatest(low * low + 2 * (high - low) * rest / step, F.lit(0.0)))
    return (at - 1) * step + F.least(step, F.coalesce(F.try_divide(2 * rest, low + root), F.lit(0.0)))


def _targets(sources: DataFrame, words: float, repeats: int) -> DataFrame:
    """Share ``words`` among sources by weight, none above ``repeats`` times its size; what that leaves is shared again.

    Only sums reach the Spark driver. The rate, words per unit of weight, grows
    until no further source is full.
    """
    limit, rate = F.col("source_size") * repeats, 0.0
    while True:
        full = F.col("weight") * rate > limit
        full_words, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (words - (full_words or 0)) / weight if weight else rate
        if raised <= rate:
            return sources.withColumn("target", F.least(F.col("weight") * rate, limit).cast("double"))
        rate = raised


def curriculum_mix(docs: DataFrame, schedules: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """One row per document, sorted by when it is first due: doc_id, source, size, source_size, target, taken, position, passes.

    ``schedules`` has a source and its ``weights``, an array of two weights or
    more at even steps of training time, linear in between. Together the sources
    give ``share`` times all words, none more than ``repeats`` times its own.
    ``passes`` lists the document's uses, each with its position in training (0
    to 1) and the words taken; ``taken`` is their sum. The document at which a
    source reaches its target gives only its first words.

    A null text has size 0. The null source is a source like any other. A source
    without a schedule gives nothing; documents that give nothing come last,
    with a null position. Order within a source follows a hash of doc_id and
    text, so reruns agree; repeated rows each count. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_key().alias("place")).checkpoint()
    bits = max(1, min(20, math.ceil(math.log2(max(1, rows.count()) / RANGE_ROWS + 1))))
    rows = rows.withColumn("range", F.shiftrightunsigned("place", 64 - bits))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size")).checkpoint()

    plans = schedules.select(F.col("source").alias("_source"), "weights", _running_integral(F.col("weights")).alias("integral"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    sources = sizes.join(plans, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "weights", "integral", F.coalesce(F.element_at("integral", -1), F.lit(0.0)).alias("weight")
    ).checkpoint()
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = _targets(sources, words * share, repeats)

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    ranges = ranges.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "range_size", "weight")
    ranges = ranges.withColumnsRenamed({"source": "_source", "range": "_range"})

    within = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range"))
    )

    def use(number: Column) -> Column:
        start = F.col("before") + F.col("within") + number * F.col("source_size")
        taken = F.least("size", F.greatest(F.floor("target") - start, F.lit(0))).cast("long")
        return F.struct(_moment(F.try_divide(start, F.col("target"))).alias("position"), taken.alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), use), lambda u: u["words"] > 0)
    mixed = placed.withColumn("passes", uses).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.aggregate("passes", F.lit(0).cast("long"), lambda total, u: total + u["words"]).alias("taken"),
        F.get("passes", F.lit(0))["position"].alias("position"),
        "passes",
    )
    return mixed.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def training_order(mixed: DataFrame) -> DataFrame:
    """Every use of every document in training order: doc_id, position, words (take the text's first ones)."""
    return mixed.select("doc_id", F.inline("passes")).orderBy("position", "doc_id")
