"""Repeated lines against a comparison of all lines. All texts are made up."""

import random

from pyspark.sql import functions as F

from touchline.llm.bits import bit_filter, perhaps_in
from touchline.llm.lines import EDITS, LEAST_CHARS, drop_repeated_lines


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _edit(pick, line, edits):
    for _ in range(edits):
        at = pick.randrange(len(line))
        line = pick.choice([line[:at] + line[at + 1 :], line[:at] + pick.choice("xyzé") + line[at:], line[:at] + pick.choice("xyzé") + line[at + 1 :]])
    return line


def test_removed_lines_against_all_pairs(spark):
    pick = random.Random(3)
    seeds = ["".join(pick.choices("abcdefg ", k=pick.randint(18, 40))) for _ in range(4)]
    docs = [(i, "\n".join(_edit(pick, pick.choice(seeds), pick.randint(0, 4)) for _ in range(3))) for i in range(30)]
    earlier, expected = [], {}
    for doc_id, text in docs:
        kept = []
        for line in text.split("\n"):
            near = (min(len(line), len(other)) >= LEAST_CHARS and _distance(line, other) <= EDITS for other in earlier)
            if line not in earlier and not any(near):
                kept.append(line)
            earlier.append(line)
        expected[doc_id] = "\n".join(kept)
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_a_filter_loses_nothing_and_drops_most_others(spark):
    rows = spark.range(4000).select(F.col("id").alias("key"))
    present = bit_filter(rows.where("key % 2 = 0"))
    passed = {r["key"] for r in perhaps_in(rows, "key", present).collect()}
    assert passed >= set(range(0, 4000, 2))
    assert len(passed) < 2010
    assert perhaps_in(rows, "key", bit_filter(rows.limit(0))).count() == 0
