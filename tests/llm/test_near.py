"""Near copies at the edge of similarity whose passages also occur elsewhere. All texts are made up."""

import random

from touchline.llm.near import near_duplicates


def test_pairs_of_long_texts_of_unequal_length_are_found(spark):
    draw = random.Random(11)

    def passage(n):
        return ["".join(draw.choice("abcdefghij") for _ in range(7)) for _ in range(n)]

    frequent, rows = passage(400), []
    for pair in range(120):
        parts = [passage(150) for _ in range(8)]
        text = [word for part in parts for word in part]
        rows += [(100 * pair, " ".join(text)), (100 * pair + 1, " ".join(text[: int(0.805 * len(text))]))]
        rows += [(100 * pair + 10 + i, " ".join(part + frequent)) for i, part in enumerate(parts)]
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [pair for pair in range(120) if found[100 * pair + 1] != 100 * pair] == []
