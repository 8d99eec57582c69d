"""Exact copies among rows without an id or with a repeated one. All texts are made up."""

from touchline.llm.exact import exact_duplicates


def test_unique_text_keeps_apart_from_copies_with_its_beginning(spark):
    start = "the same beginning " * 20
    rows = [(None, start + "a"), (None, start + "b"), (5, start + "a"), (6, start + "c"), (6, start + "d"), (7, start + "d")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found), key=str) == sorted(
        [(None, 5, 2, False), (None, None, 1, True), (5, 5, 2, True), (6, 6, 1, True), (6, 7, 2, False), (7, 7, 2, True)], key=str
    )
