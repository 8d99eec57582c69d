"""Stages of the corpus pipeline on rows without an id or with a repeated one. All texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def _text(seed, letters="abcdefgh", n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(6)) for _ in range(n))


def _rows(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_near_copies_fall_alone(spark):
    text, other, third = _text(1), _text(2), _text(3)
    rows = [(1, text), (None, f"{text} more"), (None, other), (None, other), (None, None), (7, third), (7, _text(4)), (3, f"{third} more")]
    kept = corpus_pipeline.keep_one_near_copy(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert _rows(kept) == sorted([(1, text), (None, other), (None, None), (7, _text(4)), (3, f"{third} more")], key=str)


def test_contaminated_rows_fall_alone(spark, scratch):
    item = _text(5, n=30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(None, _text(6)), (4, _text(7)), (None, None)]
    docs = spark.createDataFrame([*clean, (None, f"{_text(8)} {item}"), (4, item)], SCHEMA)
    assert _rows(corpus_pipeline.drop_contaminated(spark, docs, scratch)) == sorted(clean, key=str)


@pytest.mark.parametrize("odd", [None, 5_000])
def test_rejected_rows_fall_alone(spark, scratch, odd):
    rows = [(i, _text(i, "abcde" if i % 2 else "vwxyz", 40)) for i in range(400)]
    spark.createDataFrame([(i, i % 2, 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    good, poor = ([(odd, _text(1_000 + i, letters, 40)) for i in range(20)] for letters in ("abcde", "vwxyz"))
    kept = _rows(corpus_pipeline.keep_good(spark, spark.createDataFrame(rows + good + poor, SCHEMA), scratch))
    assert sum(r in kept for r in good) >= 18 and sum(r in kept for r in poor) <= 2
