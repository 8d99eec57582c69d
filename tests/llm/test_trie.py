"""The conversation trie against a plain one. All chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from touchline.llm import trie
from touchline.llm.trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def _rows():
    draw = random.Random(8)
    rows = []
    for conv in range(120):
        rows += [(conv, t, draw.choice(["user", None]), draw.choice(["hello there", "yes", None])) for t in range(draw.choice([0, 1, 3, 6]))]
        rows.append((conv, None, None, None))
    for conv in range(200, 260):
        rows += [(conv, 0, "user", "the same"), (conv, 1, "assistant", "conversation every time")]
    rows += [(300, t, "user", f"turn {t}") for t in range(400)]
    return [(*r, "clash") for r in rows]


def _plain(rows):
    turns, words = defaultdict(list), {}
    for conv, turn, role, text, _ in rows:
        turns[conv] += [(turn, role or "", text or "")] if (turn, role, text) != (None, None, None) else []
    members, ends = defaultdict(list), defaultdict(list)
    for conv, own in turns.items():
        path = tuple(t[1:] for t in sorted(own, key=lambda t: t[0]))
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
        ends[path].append(conv)
    children = defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    out, total = [], {}
    for path in sorted(members, key=len, reverse=True):
        n, below = len(members[path]), [total[c] for c in children[path]]
        saved = (n - 1) * (len(path[-1][1].split()) if path else 0) + sum(s for _, s in below)
        total[path] = (sum(x for x, _ in below) or 1, saved)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        out.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, n, len(below), *total[path], digest))
    return sorted(out, key=str)


@pytest.mark.parametrize(("shard", "merged"), [(100_000, 500), (40, 500), (40, 3)])
def test_equals_plain_trie(spark, monkeypatch, shard, merged):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(trie, "MERGED_SHARDS", merged)
    monkeypatch.setattr(trie, "IDS_A_CHUNK", 7)
    got = prefix_trie(spark.createDataFrame(_rows(), SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got), key=str) == _plain(_rows())


def test_empty_and_single(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).collect() == []
    one = prefix_trie(spark.createDataFrame([(7, None, None, None, "")], SCHEMA)).collect()
    assert [tuple(r) for r in one] == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]
