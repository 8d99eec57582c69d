"""Vector codes against plain integer arithmetic on made-up vectors."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from touchline.llm.codes import compress_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, vector int, code string"


def _plain(rows):
    kept = [(i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(8)]
    first = sorted(kept)[:16]
    books = [[cut(v)[p] for _, v, _ in first] for p in range(8)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(6):
        for p in range(8):
            groups = defaultdict(list)
            for _, v, _ in kept:
                groups[best(cut(v)[p], books[p])[1]].append(cut(v)[p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k], strict=True)] if k in groups else e for k, e in enumerate(books[p])]
    out, errors = [], defaultdict(int)
    for i, v, label in kept:
        found = [best(cut(v)[p], books[p]) for p in range(8)]
        errors[label] += sum(d for d, _ in found)
        out.append((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), label))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, c, e, errors[label], digest) for i, c, e, label in out)


def _check(spark, rows):
    table = spark.createDataFrame([(i, v, label, 7, "clash") for i, v, label in rows], SCHEMA).repartition(3)
    got = compress_vectors(table).select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()
    assert sorted(map(tuple, got)) == _plain(rows)


def test_equals_plain_arithmetic(spark):
    draw = random.Random(2)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25]) + draw.gauss(0, 0.05) for _ in range(24)], draw.choice([1, 2, None])) for i in range(300)]
    rows += [(300, None, 1), (301, [float("nan")] + [0.0] * 23, 1), (302, [None] + [0.0] * 23, 1), (303, [float("inf")] * 24, None)]
    _check(spark, rows + [(400 + i, rows[5][1], 3) for i in range(100)])


def test_few_rows_and_none(spark):
    _check(spark, [(5, [0.5] * 8, 1), (3, [-0.5] * 8, None)])
    assert compress_vectors(spark.createDataFrame([(1, None, 1, 0, "")], SCHEMA)).collect() == []


def test_nearest_is_exact():
    draw = np.random.default_rng(4)
    rows, entries = draw.integers(-9, 9, (500, 5)), draw.integers(-9, 9, (16, 5))
    distances = ((rows[:, None] - entries) ** 2).sum(2)
    code, error = nearest(rows, np.vstack([entries, entries]))
    assert (code == distances.argmin(1)).all() and (error == distances.min(1)).all()
