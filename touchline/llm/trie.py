"""The prefix trie of a table of conversations: what conversations share from their first turn on.

Conversations are sorted by their turns and dealt to range shards, so those with
a common beginning lie side by side. Each shard builds a ternary search tree
over its turns, encoded as numbers in sorted order. Only nodes on the way to a
shard's first or last conversation can go on in a neighbouring shard; these
open nodes are merged in rounds, each over many neighbours, until none is left.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.curriculum import word_count
from touchline.session import ensure_checkpoint_dir

SHARD_TURNS = 100_000
MERGED_SHARDS = 500
IDS_A_CHUNK = 5_000
BROADCAST_NODES = 100_000

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# A closed node has its final counts, and a parent_key if only its parent is still open.
# An open node has a key and the counts of its closed children. "chunk" rows hold, in
# ends, ids of conversations that end at an open node.
ROWS = (
    "kind string, shard long, key binary, parent_key binary, first boolean, last boolean, depth long, words long, "
    "conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, chunk long"
)
NAMES = [c.split()[0] for c in ROWS.split(", ")]
KINDS = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[c.split()[1]] for c in ROWS.split(", ")]


class _SearchTree:
    """Ternary search tree over number sequences; every node but the root stands for a prefix."""

    def __init__(self) -> None:
        self.code, self.low, self.equal, self.high = [-1], [0], [0], [0]
        self.parent, self.depth, self.words = [-1], [0], [0]

    def insert(self, sequence: list[int], words: list[int]) -> int:
        """Add a sequence and return the node at its end."""
        at = 0
        for code, n in zip(sequence, words, strict=True):
            above, links, place = at, self.equal, at
            while links[place]:
                place = links[place]
                if code == self.code[place]:
                    break
                links = self.low if code < self.code[place] else self.high
            else:
                links[place] = len(self.code)
                place = links[place]
                self.code.append(code)
                self.parent.append(above)
                self.depth.append(self.depth[above] + 1)
                self.words.append(n)
                for link in (self.low, self.equal, self.high):
                    link.append(0)
            at = place
        return at

    def walk(self) -> list[int]:
        """All nodes, each after its parent."""
        order, waiting = [0], [self.equal[0]]
        while waiting:
            node = waiting.pop()
            if node:
                order.append(node)
                waiting += (self.low[node], self.high[node], self.equal[node])
        return order


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle one first, then those of both halves, and so on."""
    spans = [(0, n)]
    for a, b in spans:
        if a < b:
            yield (a + b) // 2
            spans += ((a, (a + b) // 2), ((a + b) // 2 + 1, b))


def _path_key(parent: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(parent + turn, digest_size=16).digest()


def _shard_rows(shard: int, members: list[int], paths: list[list[bytes]], words: list[list[int]], ids_a_chunk: int) -> Iterator[tuple]:
    """Build a shard's tree from its sorted conversations and yield its rows."""
    codes = {turn: i for i, turn in enumerate(sorted({turn for path in paths for turn in path}))}
    starts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]
    tree, ends, placed = _SearchTree(), {}, {}
    for i in _medians(len(starts)):
        at = starts[i]
        placed[i] = node = tree.insert([codes[turn] for turn in paths[at]], words[at])
        ends[node] = members[at : starts[i + 1] if i + 1 < len(starts) else len(paths)]

    size = len(tree.code)
    convs, least, children, leaves, saved = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
    for node, ids in ends.items():
        convs[node], least[node] = len(ids), min(ids)
    turns = sorted(codes, key=codes.get)
    keys, edges = {0: b""}, {}
    for name, node in (("first", placed[0]), ("last", placed[len(starts) - 1])):
        path = []
        while node >= 0:
            path.append(node)
            node = tree.parent[node]
        for node in reversed(path):
            if node:
                keys[node] = _path_key(keys[tree.parent[node]], turns[tree.code[node]])
            edges.setdefault(node, set()).add(name)

    walk = tree.walk()
    for node in reversed(walk):
        above = tree.parent[node]
        if above >= 0:
            convs[above] += convs[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])
        if node not in keys:
            leaves[node] = leaves[node] or 1
            saved[node] += (convs[node] - 1) * tree.words[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    for node in walk:
        above, ids = tree.parent[node], ends.get(node, [])
        counts = (convs[node], children[node], leaves[node], saved[node])
        if node in keys:
            edge = edges[node]
            yield ("open", shard, keys[node], keys.get(above), "first" in edge, "last" in edge, tree.depth[node], tree.words[node], least[node], None, *counts, None, None)
            for at in range(0, len(ids), ids_a_chunk):
                yield ("chunk", shard, keys[node], *[None] * 11, ",".join(map(str, ids[at : at + ids_a_chunk])), at)
        else:
            digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            known = None if above in keys else least[above]
            yield ("closed", None, None, keys.get(above), None, None, tree.depth[node], None, least[node], known, *counts, digest, None)


def _merge_open(pdf: pd.DataFrame, shards: int, final: bool) -> pd.DataFrame:
    """Join the open nodes of up to ``shards`` neighbours; those inside the joined range close, or all if it is the last."""
    nodes, low, high = {}, pdf["shard"].min(), pdf["shard"].max()
    for row in pdf.to_dict("records"):
        own = nodes.setdefault(row["key"], {**row, **dict.fromkeys(COUNTS, 0), "first": False, "last": False})
        for name in COUNTS:
            own[name] += row[name]
        own["conv_id"] = min(own["conv_id"], row["conv_id"])
        own["first"] |= bool(row["first"]) and row["shard"] == low
        own["last"] |= bool(row["last"]) and row["shard"] == high
    for own in sorted(nodes.values(), key=lambda n: -n["depth"]):
        own["shard"] = low // shards
        if final or not (own["first"] or own["last"]):
            own["kind"] = "merged"
            own["n_leaves"] = own["n_leaves"] or 1
            own["saved_tokens"] += (own["n_convs"] - 1) * own["words"]
            if own["depth"]:
                above = nodes[own["parent_key"]]
                above["n_children"] += 1
                above["n_leaves"] += own["n_leaves"]
                above["saved_tokens"] += own["saved_tokens"]
    return pd.DataFrame(list(nodes.values()), columns=NAMES).astype(object)


def _digests(chunks: DataFrame) -> DataFrame:
    """SHA-256 of each open node's ids, read in order chunk by chunk, so that memory holds one batch."""

    def run(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if state is None or k != key:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = k, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done])], names=["_key", "_ends"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["_key", "_ends"])

    ordered = chunks.select("key", "shard", "chunk", "ends").repartition("key").sortWithinPartitions("key", "shard", "chunk")
    return ordered.mapInArrow(run, "_key binary, _ends string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie: each distinct beginning of one or more conversations.

    ``turns`` has conv_id, turn, role and text. Turns follow each other by
    ``turn``, null first; equal ones by a hash of role and text. A null role or
    text counts as empty; repeated rows are turns of their own. A row in which
    turn, role and text are all null stands for no turn: it makes known a
    conversation that may have none. Rows without conv_id are left out, other
    columns ignored.

    Columns: conv_id, the smallest member's; depth, the turns of the beginning
    (the root has none); parent_conv_id; n_convs, the conversations that begin
    so; n_children; n_leaves, the childless nodes below, or the node itself;
    saved_tokens, the words of last turns that the trie stores once instead of
    once per conversation, summed over the subtree; ends_sha256, the SHA-256 of
    the ascending, comma-joined ids of conversations with no further turn.

    A task holds one shard; a conversation's turns, as hashes, must fit a task.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_hash = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    entry = F.struct(F.col("turn").alias("turn"), turn_hash.alias("hash"), word_count(text).alias("words"))
    real = F.coalesce("turn", "role", "text").isNotNull()
    convs = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.when(real, entry).alias("entry"))
    convs = convs.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns")).select(
        "conv_id", F.col("turns.hash").alias("path"), F.col("turns.words").alias("words")
    ).checkpoint()
    total = convs.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_TURNS))

    ids_a_chunk = IDS_A_CHUNK

    def build(batches):
        members, paths, words = [], [], []
        for batch in batches:
            members += batch.column("conv_id").to_pylist()
            paths += batch.column("path").to_pylist()
            words += batch.column("words").to_pylist()
        if members:
            rows = list(_shard_rows(TaskContext.get().partitionId(), members, paths, words, ids_a_chunk))
            for at in range(0, len(rows), 10_000):
                columns = zip(*rows[at : at + 10_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, KINDS, strict=True)], names=NAMES)

    sorted_convs = convs.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    rows = sorted_convs.mapInArrow(build, ROWS).checkpoint()
    waiting, merged = rows.where("kind = 'open'"), None
    while True:
        final = shards <= MERGED_SHARDS
        merge = partial(_merge_open, shards=MERGED_SHARDS, final=final)
        step = waiting.groupBy(F.floor(F.col("shard") / MERGED_SHARDS)).applyInPandas(lambda pdf: merge(pdf), ROWS).checkpoint()
        closed = step.where("kind = 'merged'")
        merged = closed if merged is None else merged.unionByName(closed)
        if final:
            break
        waiting, shards = step.where("kind = 'open'"), math.ceil(shards / MERGED_SHARDS)

    parents = merged.select(F.col("key").alias("_parent"), F.col("conv_id").alias("_parent_conv_id"))
    if merged.count() <= BROADCAST_NODES:
        parents = F.broadcast(parents)
    merged = merged.join(_digests(rows.where("kind = 'chunk'")), F.col("key") == F.col("_key"), "left")
    merged = merged.withColumn("ends", F.coalesce("_ends", F.sha2(F.lit(""), 256))).drop("_key", "_ends")
    nodes = rows.where("kind = 'closed'").unionByName(merged).join(parents, F.col("parent_key") == F.col("_parent"), "left")
    return nodes.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_parent_conv_id").alias("parent_conv_id"), *COUNTS, F.col("ends").alias("ends_sha256")
    )
