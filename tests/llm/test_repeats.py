"""Removal of repeated strings against a direct search. All texts are made up."""

import hashlib
import random

from touchline.llm.repeats import LENGTH, drop_repeated_strings


def _expected(rows):
    seen, out = {}, []
    for i, text in rows:
        data = (text or "").encode()
        for s in range(len(data) - LENGTH + 1):
            own = data[s : s + LENGTH]
            seen[own] = min(seen.get(own, i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - LENGTH + 1):
            if seen[data[s : s + LENGTH]] < i:
                gone[s : s + LENGTH] = [True] * LENGTH
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_repeated_strings(spark):
    draw = random.Random(6)
    passages = ["".join(draw.choice("abcdé ") for _ in range(draw.randint(30, 160))) for _ in range(12)]
    rows = [(i, "".join(draw.choice(passages)[draw.randint(0, 9) :] for _ in range(draw.randint(1, 5)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "x" * 700), (103, "x" * 400), (104, "ab" * 300), (105, "ab" * 90 + "c" * 49), (106, "c" * 49), (5, rows[5][1]), (107, rows[5][1])]
    found = drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(tuple(r)[:5] for r in found.collect()) == _expected(rows)


def test_no_rows_and_no_repeats(spark):
    rows = spark.createDataFrame([(1, "short"), (None, None)], "doc_id long, text string")
    assert {r.n_removed for r in drop_repeated_strings(rows).collect()} == {0}
    assert drop_repeated_strings(rows.limit(0)).count() == 0


def test_texts_are_cut_into_strings_once(spark, capsys):
    rows = spark.createDataFrame([(1, "made up " * 20), (2, "made up " * 30)], "doc_id long, text string")
    drop_repeated_strings(rows).explain()
    assert capsys.readouterr().out.count("MapInArrow _strings(") == 1
