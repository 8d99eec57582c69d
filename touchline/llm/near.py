"""Near-duplicate documents by bottom-k sketches.

One hash function gives every document the k smallest hashes of its word
shingles. Inverted lists of these values generate overlaps, the sketch of a
pair's union estimates its similarity, and full shingle sets confirm it.

Documents with equal shingle sets are one node, so copies cost nothing. Each
node enters the lists of its rarest values only, just enough of them that two
similar nodes must meet. Nodes are first compared with one head for each list;
after that, only nodes of one list that are still unconnected are compared. A
list's head is the node whose values are the most common ones, which is the
least edited text among near copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.bits import bit_filter, perhaps_in
from touchline.llm.components import components
from touchline.llm.text import mix, row_key, shingles, slices, words
from touchline.session import ensure_checkpoint_dir

SKETCH = 128
# Sampling errors of a sketch that are allowed for; similar pairs exceed them about once in 30,000.
DEVIATIONS = 4.0


def _least_hits(share: float, drawn: Column, total: Column) -> Column:
    """The fewest hits to expect when ``drawn`` of ``total`` values are drawn, ``share`` of which would hit."""
    error = F.sqrt(drawn * (share * (1 - share)) * F.greatest(1 - drawn / total, F.lit(0.0)))
    return F.ceil(drawn * share - DEVIATIONS * error - 1e-6).cast("int")


def _distinct(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of each distinct shingle, by row and then by hash."""
    hashes, bounds = shingles(*words(column), size)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def _sketched(size: int):
    def run(batches):
        for batch in slices(batches):
            row, hashes = _distinct(batch.column("text"), size)
            n = np.bincount(row, minlength=batch.num_rows)
            ends = np.concatenate([[0], np.cumsum(n)])
            total = np.zeros(batch.num_rows, np.uint64)
            np.add.at(total, row, mix(hashes + np.uint64(1)))
            least = np.arange(len(row)) - ends[row] < SKETCH
            # Without their lowest bit, hashes keep their order as signed numbers.
            sketch = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.minimum(n, SKETCH))]), pa.int32()), pa.array((hashes[least] >> np.uint64(1)).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("holder"), pa.array(mix(total + n.astype(np.uint64)).view(np.int64)), pa.array(n), sketch],
                names=["doc_id", "holder", "node", "n_shingles", "sketch"],
            )

    return run


def _confirmed(size: int, percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""

    def run(batches):
        for whole in batches:
            for batch in slices([whole], "text_a"):
                (row_a, a), (row_b, b) = (_distinct(batch.column(c), size) for c in ("text_a", "text_b"))
                row, hashes = np.concatenate([row_a, row_b]), np.concatenate([a, b])
                order = np.lexsort((hashes, row))
                row, hashes = row[order], hashes[order]
                both = np.bincount(row[1:][(row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1])], minlength=batch.num_rows)
                union = np.bincount(row, minlength=batch.num_rows) - both
                yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))

    return run


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are similar: estimated by sketches, then confirmed on whole texts."""
    nodes = perhaps_in(nodes, "node", bit_filter(pairs.select("a").union(pairs.select("b"))))
    a = nodes.select(F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("sketch_a"))
    b = nodes.select(F.col("node").alias("b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("sketch_b"))
    size_of_union = (F.col("n_a") + F.col("n_b")) * (100 / (100 + percent))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    likely = (
        pairs.join(a, "a").join(b, "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .where(shared >= _least_hits(percent / 100, F.size(union), size_of_union))
        .select("a", "b").checkpoint()
    )
    wanted = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct()
    holders = nodes.join(wanted, "node", "left_semi").select("node", "holder").checkpoint()
    held = perhaps_in(docs.select(F.xxhash64("text").alias("holder"), "text"), "holder", bit_filter(holders.select("holder")))
    texts = held.join(holders, "holder").dropDuplicates(["node"]).select("node", "text").checkpoint()
    return (
        likely.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_confirmed(size, percent), "a long, b long")
        .checkpoint()
    )


def near_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, holder (the xxhash64 of its text), n_shingles and root.

    Two documents are linked when their sets of distinct ``size``-word shingles
    have at least ``percent`` (80 or more) of their union in common; a shorter
    text is one shingle. Documents reachable over links have the same root. A
    text without words has no shingles and no group; its root means nothing.
    """
    if percent < 80:
        raise ValueError("sketches find pairs of 80 percent and more")
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = (
        docs.withColumn("holder", F.xxhash64("text"))
        .mapInArrow(_sketched(size), "doc_id long, holder long, node long, n_shingles long, sketch array<long>")
        .checkpoint()
    )
    nodes = (
        sets.where("n_shingles > 0").groupBy("node")
        .agg(F.min("holder").alias("holder"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .checkpoint()
    )
    share, n = percent / 100, F.col("n_shingles")
    # Similar sets have at least this many values in both sketches, seen from the larger set and from the smaller one.
    # The larger set's sketch ends first, and the smaller set only knows how large the other can be.
    as_larger = _least_hits(share, F.col("held"), n)
    whole = F.ceil(n * (2 * share / (1 + share)) - 1e-6).cast("int")
    as_smaller = F.when(n <= SKETCH * share, whole).otherwise(F.least(whole, _least_hits(share, F.lit(SKETCH), n / share)))
    # So many of a set's lowest values are within the range of any similar set's sketch.
    in_range = F.when(n <= SKETCH * share, F.col("held")).otherwise(F.least(as_larger, as_smaller))
    values = (
        nodes.select("node", "n_shingles", F.size("sketch").alias("held"), F.posexplode("sketch").alias("place", "value"))
        .select("node", "n_shingles", "held", (F.col("place") < in_range).alias("reached"), "value")
    )
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").checkpoint()
    rarest = F.array_sort(F.collect_list(F.struct("holders", "value")))
    larger, smaller = (F.size("shared") - least + 1 for least in (as_larger, as_smaller))
    # What no other document has counts against any pair: the estimate and the square of its error.
    own = (1 - F.col("met") / in_range) * n
    error = F.pow(n, F.lit(2)) / in_range * (1 - in_range / n) / 8
    lists = (
        perhaps_in(values, "value", bit_filter(common.select("value"))).join(common, "value").groupBy("node", "held", "n_shingles")
        .agg(rarest.alias("shared"), F.count_if("reached").alias("met")).where(F.greatest(larger, smaller) > 0)
        .withColumn("weight", F.aggregate("shared", F.lit(0).cast("long"), lambda total, entry: total + entry["holders"]))
        .select("node", "n_shingles", "weight", own.alias("own"), error.alias("error"), larger.alias("larger"), smaller.alias("smaller"), F.posexplode(F.slice("shared", 1, F.greatest(larger, smaller))).alias("at", "entry"))
        .select("node", "n_shingles", "weight", "own", "error", "entry.value", (F.col("at") < F.col("larger")).alias("late"), (F.col("at") < F.col("smaller")).alias("early")).checkpoint()
    )
    heads = lists.groupBy("value").agg(F.max_by("node", F.struct("weight", "node")).alias("b"))
    tried = lists.join(heads, "value").where("node <> b").select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).distinct().checkpoint()
    links = _links(tried, nodes, docs, size, percent)
    roots = components(links)

    def rooted(rows: DataFrame) -> DataFrame:
        return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    apart = rooted(lists)
    split = apart.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("value")
    apart = apart.join(split, "value", "left_semi").drop("weight")
    other = apart.where("early").select("value", *(F.col(c).alias(f"other_{c}") for c in ("node", "root", "n_shingles", "own", "error")))
    most = (F.col("n_shingles") + F.col("other_n_shingles")) * ((100 - percent) / (100 + percent)) + DEVIATIONS * F.sqrt(F.col("error") + F.col("other_error"))
    rest = (
        apart.where("late").join(other, "value")
        .where("root <> other_root and n_shingles >= other_n_shingles")
        .where((F.col("other_n_shingles") * 100 >= F.col("n_shingles") * percent) & (F.col("own") + F.col("other_own") <= most + 1e-6))
        .select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")).distinct()
        .join(tried, ["a", "b"], "left_anti").checkpoint()
    )
    more = _links(rest, nodes, docs, size, percent)
    if not more.isEmpty():
        roots = components(links.union(more))
    return rooted(sets.select("doc_id", "holder", "node", "n_shingles")).drop("node")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked as in near_groups. component_id is the smallest doc_id
    reachable over links, and the row that has it is kept. A text without words
    is linked with nothing and kept. Repeated rows tie and share their fate. A
    row without doc_id takes its component's id and is kept only where the whole
    component has none. Columns other than doc_id and text are ignored.
    """
    members = near_groups(docs, size, percent)
    least = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = members.join(least, "root")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def later_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keys (row, see row_key) of the rows of ``docs`` that are near copies of another row, and whether it comes first.

    Of a group the row with the smallest doc_id comes first; rows without one
    come last. A first row is only listed if it occurs several times, id and
    text alike; one of these is to stay.
    """
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "holder").alias("place")
    places = near_groups(docs, size, percent).where("n_shingles > 0").groupBy("root", place).agg(F.count(F.lit(1)).alias("times"))
    least = places.groupBy("root").agg(F.min("place").alias("least"))
    found = places.join(least, "root").withColumn("first", F.col("place").eqNullSafe(F.col("least"))).where("not first or times > 1")
    return found.select("place.doc_id", "place.holder", "first").select(row_key(F.col("holder")).alias("row"), "first")
