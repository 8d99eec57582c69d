"""Mixing sources against a plain version on small rows. All texts are made up."""

import math
import random
from collections import defaultdict

import pytest

from touchline.llm.curriculum import curriculum_mix, dealt_schedules, training_order

SCHEMA = "doc_id long, source string, text string, target string, weights int"
PATTERNS = [[7, 5, 3], [1, 2, 3], [1, 1, 1]]


def _rows(seed=3):
    draw = random.Random(seed)
    rows = [(i, draw.choice(["b", "a", "Z", "é", None, "hot", "hot", "hot", "hot"]), " ".join(["w x"] * draw.choice([0, 1, 5, 80]))) for i in range(300)]
    rows += [(300, "long", "word " * 50_000), (301, "empty", None), (302, "empty", " \n"), (303, "a", "one\x0btwo\x0cthree"), (303, "a", "one\x0btwo\x0cthree"), (None, "a", "x y")]
    return [(*r, "clash", 1) for r in rows]


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    return curriculum_mix(docs, dealt_schedules(docs, PATTERNS)).cache()


def _plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, done = 1.5 * sum(sizes.values()), {}
    while True:
        left = [s for s in order if s not in done]
        rate = (total - sum(done.values())) / sum(weight[s] for s in left)
        over = [s for s in left if rate * weight[s] > 2 * sizes[s]]
        if not over:
            return done | {s: rate * weight[s] for s in left}
        done |= {s: 2 * sizes[s] for s in over}


def test_targets_and_words(mixed):
    sizes, taken = defaultdict(int), defaultdict(int)
    rows = mixed.collect()
    assert len(rows) == len(_rows())
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(p.words for p in r.passes)
    expected = _plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, expected[r.source], rel_tol=1e-9)
    assert all(taken[s] == math.floor(expected[s] + 1e-9) for s in sizes)
    assert {r.size for r in rows if r.doc_id == 303} == {3}


def test_words_follow_the_schedule(spark):
    docs = spark.createDataFrame([(i, "early" if i % 2 else "even", "a b c d") for i in range(4_000)], "doc_id long, source string, text string")
    schedules = spark.createDataFrame([("early", [3.0, 0.0]), ("even", [1.5, 1.5])], "source string, weights array<double>")
    uses = training_order(curriculum_mix(docs, schedules, share=1.0).where("source = 'early'")).collect()
    assert [u.position for u in uses] == sorted(u.position for u in uses)
    # The weight falls in a straight line to zero, so by time t it has given 1 - (1 - t)**2 of its words.
    for t in (0.1, 0.5, 0.9):
        assert abs(sum(u.words for u in uses if u.position <= t) / 8_000 - (1 - (1 - t) ** 2)) < 0.002


def test_reruns_agree_and_empty_tables_pass(spark, mixed):
    docs = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    again = curriculum_mix(docs, dealt_schedules(docs, PATTERNS))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    assert curriculum_mix(docs.limit(0), dealt_schedules(docs.limit(0), PATTERNS)).collect() == []
