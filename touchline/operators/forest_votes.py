"""Predictions of fitted forests for long tables.

Spark's own models walk every tree for every row, which for hundreds of trees of
full depth waits on memory at nearly every node. A forest splits a feature at few
thresholds, one less than its bins, so here each interval between them has a row
of bits: the leaves, of all trees, that a value in it can still reach. What all
of a match's values leave standing is one leaf per tree. The votes are added as
Spark adds them, so predictions are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.session import scratch_path

# Leaves in a word, one bit each.
WORD = 64


def _nodes(spark: SparkSession, model: PipelineModel) -> pd.DataFrame:
    """The nodes of a fitted forest, parents before children, as Spark ML saves them."""
    path = scratch_path(spark, "forests")
    model.stages[-1].write().save(path)
    node = F.col("nodeData")
    return spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"),
        node["split"]["featureIndex"].alias("feature"), F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
        node["impurityStats"].alias("counts"),
    ).toPandas().sort_values(["tree", "id"], ignore_index=True)


def leaf_tables(nodes: pd.DataFrame, features: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Per feature its thresholds and the reachable leaves of each interval as bits, and every leaf's votes.

    A tree's leaves start at a new word, so that no word holds leaves of two trees.
    """
    thresholds = [np.unique(nodes["threshold"][nodes["feature"] == f]) for f in range(features)]
    low = np.zeros((len(nodes), features), dtype=np.int32)
    high = np.tile(np.array([len(t) for t in thresholds], dtype=np.int32), (len(nodes), 1))
    first = nodes.groupby("tree")["id"].transform("size").groupby(nodes["tree"]).first().cumsum().shift(fill_value=0)
    start = nodes["tree"].map(first).to_numpy()
    slots = np.full(len(nodes), -1)
    used, tree = 0, None
    rows = zip(*(nodes[c].tolist() for c in ("tree", "left", "right", "feature", "threshold")), strict=True)
    for i, (of, left, right, feature, threshold) in enumerate(rows):
        if of != tree:
            used, tree = -(-used // WORD) * WORD, of
        if left < 0:
            slots[i] = used
            used += 1
            continue
        left, right = start[i] + left, start[i] + right
        place = np.searchsorted(thresholds[feature], threshold)
        low[left] = low[right] = low[i]
        high[left] = high[right] = high[i]
        high[left, feature] = min(high[i, feature], place)
        low[right, feature] = max(low[i, feature], place + 1)
    leaves = slots >= 0
    size = -(-used // WORD) * WORD
    counts = np.array(nodes["counts"][leaves].tolist(), dtype=float)
    votes = np.zeros((size, counts.shape[1]))
    votes[slots[leaves]] = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-300)
    masks = []
    for f in range(features):
        reachable = np.zeros((len(thresholds[f]) + 1, size), dtype=bool)
        interval = np.arange(len(thresholds[f]) + 1)[:, None]
        reachable[:, slots[leaves]] = (interval >= low[leaves, f]) & (interval <= high[leaves, f])
        masks.append(np.packbits(reachable, axis=1, bitorder="little").view("<u8"))
    return thresholds, masks, votes


def _predict(inputs: list[str], keep: list[str], forests: dict[str, tuple], rows: int = 64):
    """A function over Arrow batches, built as a closure so executors receive it by value.

    It works on ``rows`` matches at a time, whose bits fit in a core's cache.
    """

    def classes(values: list[np.ndarray], thresholds, masks, votes) -> np.ndarray:
        places = [np.searchsorted(t, v) for t, v in zip(thresholds, values, strict=True)]
        out = np.empty(len(values[0]))
        for a in range(0, len(out), rows):
            left = masks[0][places[0][a : a + rows]]
            for mask, place in zip(masks[1:], places[1:], strict=True):
                left &= mask[place[a : a + rows]]
            flat = left.ravel()
            found = np.flatnonzero(flat)
            bit = np.frexp(flat[found].astype(float))[1] - 1
            leaf = found % left.shape[1] * WORD + bit
            out[a : a + rows] = votes[leaf].reshape(len(left), -1, votes.shape[1]).sum(axis=1).argmax(axis=1)
        return out

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in inputs]
            found = [pa.array(classes(values, *forest)) for forest in forests.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *found], [*keep, *(f"{name}_pred" for name in forests)])

    return predict


def with_predictions(fitted: dict[str, PipelineModel], df: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``df`` and, for each forest, its most probable class as ``<name>_pred``.

    The forests share their input columns, which must not be null.
    """
    inputs = next(iter(fitted.values())).stages[0].getInputCols()
    forests = {name: leaf_tables(_nodes(df.sparkSession, model), len(inputs)) for name, model in fitted.items()}
    rows = df.select(*dict.fromkeys([*inputs, *keep]))
    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField(f"{name}_pred", T.DoubleType()) for name in fitted])
    return rows.mapInArrow(_predict(inputs, keep, forests), schema)
