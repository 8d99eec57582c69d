"""Quality classifier by importance resampling.

Hashed n-gram models of wanted (target) text and of each kind of unwanted raw
text are fitted on labelled documents. A document's log weight is how much
likelier the target model makes its n-grams than the least favourable raw model
does, and the documents to keep are sampled by these weights with Gumbel top-k.

N-grams are words, word pairs, word beginnings (so that inflected forms count
together) and long repetitions of one word. Each counts once per document, and
only when the labelled documents leave no doubt that it tells the models apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import _LOWER_CODES, _STEP, hash_spans, mix, shingles, slices, text_buffer
from touchline.session import ensure_checkpoint_dir

LABELLED_ROWS = 20_000
BUCKETS = 1 << 17
STEM_BYTES = 4
REPEATS = (5, 8)
FEATURES = 3 * BUCKETS + len(REPEATS)

COMMON = 0.005
LEAST_RATIO = 1.5
LEAST_DEVIATIONS = 4.0
REJECT_BELOW = -4.0
TEMPERATURE = 0.1

_KIND = np.full(256, 3, np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2
_KIND[:33] = 0


def ngram_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and feature number of every n-gram of a text column, in no order and with repeats."""
    data, bounds = text_buffer(column)
    kind = _KIND[data]
    first = kind > 0
    first[1:] &= kind[1:] != kind[:-1]
    rows = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[rows] = kind[rows] > 0
    starts = np.flatnonzero(first)
    tokens, token_bounds = hash_spans(data, starts, np.where(_KIND > 0, _LOWER_CODES, 0)), np.searchsorted(starts, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(token_bounds))
    pairs, pair_bounds = shingles(tokens, token_bounds, 2)
    stems, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(STEM_BYTES):
        at = np.minimum(starts + k, max(len(data) - 1, 0))
        inside &= (kind[at] == kind[starts]) & (at == starts + k) & ((k == 0) | ~first[at])
        stems = stems * _STEP + np.where(inside, _LOWER_CODES[data[at]], 0).astype(np.uint64)
    found = [
        (row, tokens % np.uint64(BUCKETS)),
        (np.repeat(np.arange(len(bounds) - 1), np.diff(pair_bounds)), pairs % np.uint64(BUCKETS) + np.uint64(BUCKETS)),
        (row, mix(stems) % np.uint64(BUCKETS) + np.uint64(2 * BUCKETS)),
    ]
    same = np.zeros(len(tokens), np.int64)
    if len(tokens) > 1:
        new = np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (row[1:] != row[:-1])])
        at = np.arange(len(tokens))
        same = at - np.maximum.accumulate(np.where(new, at, 0)) + 1
    found += [(row[same == n], np.full(int((same == n).sum()), 3 * BUCKETS + k, np.uint64)) for k, n in enumerate(REPEATS)]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]).astype(np.int64)


def _labelled_features(batches):
    """Each labelled document's distinct features, with two smallest word-pair hashes that near copies share."""
    for batch in slices(batches):
        row, feature = ngram_features(batch.column("text"))
        keys = np.unique(row * FEATURES + feature)
        ends = np.searchsorted(keys, np.arange(batch.num_rows + 1) * FEATURES)
        features = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys % FEATURES, pa.int32()))
        paired = feature // BUCKETS == 1
        least = [np.full(batch.num_rows, 2**64 - 1, np.uint64) for _ in range(2)]
        for k, salt in enumerate((1, 2)):
            np.minimum.at(least[k], row[paired], mix(mix(feature[paired].astype(np.uint64)) + np.uint64(salt)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(v.view(np.int64)) for v in least] + [features, batch.column("target"), batch.column("raw")],
            names=["copy_a", "copy_b", "features", "target", "raw"],
        )


@dataclass(frozen=True)
class WeightModel:
    """For each raw model, the features that count and their log ratio of target to raw."""

    features: tuple[np.ndarray, ...]
    ratios: tuple[np.ndarray, ...]


def fit_weights(docs: DataFrame, labels: DataFrame, target: Column, raw: list[Column]) -> WeightModel:
    """Fit the target model and one model for each condition in ``raw`` on documents that ``labels`` covers.

    ``target`` and ``raw`` are conditions on columns of ``labels``; null is
    false. At most LABELLED_ROWS labels are used, spread evenly by a hash of
    their doc_id; near copies among them count once. Without labels of some
    kind its model says nothing, and all weights are 0.
    """
    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("int")

    sample = (
        labels.where(F.col("doc_id").isNotNull())
        .select("doc_id", flag(target).alias("target"), F.array(*map(flag, raw)).alias("raw"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_ROWS)
    )
    ensure_checkpoint_dir(docs.sparkSession)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", "target", "raw")
        .mapInArrow(_labelled_features, "copy_a long, copy_b long, features array<int>, target int, raw array<int>")
        .dropDuplicates(["copy_a", "target", "raw"])
        .dropDuplicates(["copy_b", "target", "raw"])
        .checkpoint()
    )
    sums = [F.sum("target").alias("t"), *(F.sum(F.col("raw")[k]).alias(f"r{k}") for k in range(len(raw)))]
    totals = rows.agg(*sums).first()
    counts = rows.select(F.explode("features").alias("feature"), "target", "raw").groupBy("feature").agg(*sums)
    features, ratios = [], []
    for k in range(len(raw)):
        wanted, unwanted = totals["t"] or 0, totals[f"r{k}"] or 0
        if not wanted or not unwanted:
            features.append(np.zeros(0, np.int64))
            ratios.append(np.zeros(0))
            continue
        a, b, common = F.col("t") / wanted, F.col(f"r{k}") / unwanted, COMMON + 1 / unwanted
        ratio = F.log((a + common) / (b + common))
        spread = F.sqrt((F.col("t") + F.col(f"r{k}")) / (wanted + unwanted) * (1 / wanted + 1 / unwanted))
        clear = counts.where((F.abs(ratio) >= LEAST_RATIO) & (F.abs(a - b) >= LEAST_DEVIATIONS * spread)).select("feature", ratio.alias("ratio")).toPandas()
        features.append(clear["feature"].to_numpy(np.int64))
        ratios.append(clear["ratio"].to_numpy(float))
    return WeightModel(tuple(features), tuple(ratios))


def log_weights(docs: DataFrame, model: WeightModel) -> DataFrame:
    """Add log_weight to every row of ``docs``; a null or empty text has weight 0."""

    def run(batches):
        tables = []
        for features, ratios in zip(model.features, model.ratios, strict=True):
            tables.append(np.zeros(FEATURES, np.float32))
            tables[-1][features] = ratios
        counts = np.any(tables, axis=0) if tables else np.zeros(FEATURES, bool)
        for batch in slices(batches):
            row, feature = ngram_features(batch.column("text"))
            keys = np.unique((row * FEATURES + feature)[counts[feature]])
            weights = [np.bincount(keys // FEATURES, t[keys % FEATURES], batch.num_rows) for t in tables]
            weight = np.min(weights, axis=0) if weights else np.zeros(batch.num_rows)
            at = batch.schema.get_field_index("log_weight")
            yield batch.set_column(at, "log_weight", pa.array(weight, pa.float64()))

    prepared = docs.withColumn("log_weight", F.lit(None).cast("double"))
    return prepared.mapInArrow(run, prepared.schema)


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The exact ``k``-th largest value of a finite double column, found by narrowing histograms."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while True:
        inside = rows.where(F.col(column).between(low, high)).select(column)
        bins = 4096
        step = (high - low) / bins
        if step <= 0:
            return low
        number = F.least(F.floor((F.col(column) - low) / step), F.lit(bins - 1)).alias("bin")
        found = inside.groupBy(number).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for b in found:
            if k <= b["n"]:
                break
            k -= b["n"]
        low, high = b["low"], b["high"]
        if b["n"] <= few:
            values = inside.where(F.col(column).between(low, high)).orderBy(F.desc(column)).limit(k).collect()
            return values[-1][0]


def importance_sample(weighted: DataFrame, size: int, seed: int = 0, temperature: float = TEMPERATURE, key: str = "doc_id") -> DataFrame:
    """Sample ``size`` rows without replacement, with odds exp(log_weight / temperature), by Gumbel top-k.

    The noise comes from a hash of ``key`` and ``seed``, so a repeated task draws
    the same. Rows that repeat a key, or have none, share one draw. ``weighted`` is read several times; store it first.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    keyed = weighted.withColumn("sampling_key", F.col("log_weight") / temperature - F.log(-F.log(uniform)))
    if size <= 0:
        return keyed.where(F.lit(False))
    return keyed.where(F.col("sampling_key") >= kth_largest(keyed, "sampling_key", size))


def quality_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents worth training on: ``key`` and the weights, one row for each document kept.

    ``key`` is the column of ``docs`` that tells rows apart; labels always go by doc_id.

    Target text is labelled good and not toxic; raw text is labelled poor or
    toxic. As many documents are sampled as have a log weight of REJECT_BELOW
    or more, that is, are not clearly likelier to be raw text.
    """
    quality, toxic = F.col("quality"), F.col("toxic")
    model = fit_weights(docs, labels, (quality == 1) & (F.coalesce(toxic, F.lit(0)) == 0), [toxic == 1, quality == 0])
    weighted = log_weights(docs.select(key, "text"), model).select(key, "log_weight")
    ensure_checkpoint_dir(docs.sparkSession)
    weighted = weighted.checkpoint()
    return importance_sample(weighted, weighted.where(F.col("log_weight") >= REJECT_BELOW).count(), key=key)
