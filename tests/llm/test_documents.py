"""Each operator against a brute-force version on small rows, odd ones included. All texts are made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import language_model
from touchline.llm.contamination import contaminated
from touchline.llm.exact import exact_duplicates
from touchline.llm.html import extract_main_text, minimum_cut
from touchline.llm.language_model import document_scores
from touchline.llm.lines import drop_repeated_lines
from touchline.llm.near import near_duplicates
from touchline.llm.packing import best_fit_packing, pack, token_pieces
from touchline.llm.quality import fit_weights, importance_sample, log_weights
from touchline.llm.tokens import load_tokenizer, read_tokenizer, token_counts

SCHEMA = "doc_id long, text string, n_lines string, label int"


def _texts(seed=5, n=60):
    """Texts of few different words, with copies, edited copies, and odd rows."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 8))) for _ in range(90)]
    texts = [" ".join(draw.choice(vocabulary) for _ in range(draw.choice([1, 3, 5, 40, 120]))) for _ in range(n)]
    for i in range(0, n, 3):
        words = texts[i].split()
        words[draw.randrange(len(words))] = "Changed"
        texts.append(" ".join(words))
    return [(i, t, None, 1) for i, t in enumerate(texts + texts[:7] + [None, "", " \n\t ", "x" * 40_000])]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _shingles(text, size):
    words = _words(text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_exact_duplicates(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    for r in exact_duplicates(docs).collect():
        text = rows[r.doc_id][1] or ""
        assert (r.keep_id, r.group_size, r.kept) == (max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates(docs, rows):
    sets = {i: _shingles(text, 4) for i, text, *_ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 4).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_without_ids_or_rows(spark):
    text = "one two three four five six"
    odd = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "alone"), (9, None)], "doc_id long, text string")
    found = sorted(((r.doc_id or -1, r.component_id, r.kept) for r in near_duplicates(odd).collect()), key=str)
    assert found == sorted([(-1, 4, False), (4, 4, True), (4, 4, True), (-1, None, True), (9, 9, True)], key=str)
    assert near_duplicates(odd.limit(0)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines(spark):
    draw = random.Random(3)
    base = ["".join(draw.choice("abcdeé ") for _ in range(draw.randint(18, 40))) for _ in range(25)]

    def edited(line):
        for _ in range(draw.randint(0, 3)):
            at, kind = draw.randrange(len(line)), draw.randint(0, 2)
            line = line[:at] + (draw.choice("xyz") if kind < 2 else "") + line[at + (kind != 1) :]
        return line

    rows = [(i, "\n".join(edited(draw.choice(base)) for _ in range(draw.randint(1, 4))), "clash", 1) for i in range(60)]
    rows += [(100, None, None, None), (101, "", None, None), (102, "Menu\n\nRead more\n \nMenu", None, None), (103, "Read more\n\nmenu\n ", None, None)]
    seen, expected = [], {}
    for i, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            edits = 2 if len(line) >= 20 else 0
            if (len(line) < 20 and not line.strip()) or not any(line == o or (min(len(line), len(o)) >= 20 and abs(len(line) - len(o)) <= edits and _edits(line, o) <= edits) for o in seen):
                kept.append(line)
            seen.append(line)
        expected[i] = None if text is None else "\n".join(kept)
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert sorted(found.columns) == ["doc_id", "label", "n_lines", "n_removed", "text"]


def test_benchmark_passages(spark):
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    items = [(i, " ".join(draw.choice(words) for _ in range(30))) for i in range(20)] + [(50, "tiny item"), (51, None), (52, "")]
    filler = [" ".join(draw.choice(words) for _ in range(50)) for _ in range(20)]
    rows = [(i, f"{filler[i]} {items[i][1].upper()} {filler[-i]}") for i in range(10)]
    rows += [(20, " ".join(items[11][1].split()[:-2]) + " other words here"), (21, " ".join(items[12][1].split()[:15])), (22, "a tiny item"), (23, None), (None, items[3][1])]
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(10)} | {(20, 11), (22, 50), (None, 3)}
    assert all(r.word_start == 50 for r in found if r.doc_id is not None and r.doc_id < 10)


def test_language_model(spark, docs, rows):
    out = document_scores(docs, F.col("doc_id") % 5 == 2).collect()
    tokens = {i: [*_words(text), None] for i, text, *_ in rows}
    counts = Counter(t for i, own in tokens.items() if i % 5 != 2 for t in own)
    total = counts.total()
    for r in out:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(own), sum(counts[t] > 0 for t in own), total, r.doc_id % 5 == 2)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    assert len(out) == len(rows)
    assert all(r.score < 0 for r in out)
    assert document_scores(docs.limit(0), F.lit(False)).count() == 0


def test_language_model_predicts_held_out_text_better_than_counts(spark):
    draw = random.Random(4)
    kinds = [["".join(draw.choice("bcdfg") for _ in range(3)) + end for _ in range(40)] for end in ("on", "ich")]
    rows = [(i, " ".join(draw.choice(kinds[i % 2]) for _ in range(100))) for i in range(300)]
    out = document_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2)
    score, base = out.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.9 * base


def test_network_gradient():
    """Each part's slope agrees with the loss on either side."""
    draw = np.random.default_rng(1)
    network = language_model.new_network(np.zeros(language_model.SLOTS), 3).astype(np.float64)
    slots = draw.integers(1, 5, 40) + language_model.CLASSES * draw.integers(0, 3, 40)
    bounds = np.array([0, 7, 7, 40])
    tokens, before, owner = language_model._lanes(slots, bounds)
    state = np.zeros((tokens.shape[1], language_model.STATES))
    slope, _ = language_model._gradient(language_model._parts(network), before, tokens, owner >= 0, state)

    def loss(values):
        return -language_model.slot_scores(values, slots, bounds).sum() * np.log(10) / 43

    slopes = language_model._parts(slope)
    for name, part in language_model._parts(network).items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), part.shape)
        old, sides = part[at], []
        for step in (0.01, -0.01):
            part[at] = old + step
            sides.append(loss(network))
        part[at] = old
        assert slopes[name][at] == pytest.approx((sides[0] - sides[1]) / 0.02, rel=0.02), name


def test_training_runs_add_no_ends():
    slots = np.arange(1, 2_001)
    tokens, before, owner = language_model._lanes(slots, np.array([0, 2_000]), 512)
    assert tokens.shape[1] > 1 and (owner >= 0).sum() == 2_001 and ((tokens == 0) & (owner >= 0)).sum() == 1
    assert sorted(before[owner >= 0]) == list(range(2_001))


def test_language_model_hears_words_of_one_class_apart(spark):
    """All words end alike, and each decides the next one: only the order tells the texts apart."""
    cycle = ["baron", "felon", "melon", "talon", "colon", "salon"]
    rows = [(i, " ".join(cycle[(i + k) % 6] for k in range(120))) for i in range(300)]
    rows += [(1_000, " ".join(cycle * 20)), (1_001, " ".join(cycle[::-1] * 20))]
    out = document_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 1_000)
    score = {r.doc_id: r.score for r in out.where("held_out").collect()}
    assert score[1_000] > 0.7 * score[1_001]


def test_token_counts(docs, rows):
    definition = read_tokenizer("byte_bpe_50k.json")
    tokenizer = load_tokenizer(definition)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, definition).collect()}
    assert found == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows}


def test_packing_round_trip(docs, rows):
    definition = read_tokenizer("word_bpe_49k.json")
    tokenizer = load_tokenizer(definition)
    out = best_fit_packing(token_pieces(docs, definition, 128, 1), 128).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows}
    for r in out:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert len(own) == r.length and zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own)) == r.ids_crc32
    assert Counter(r.doc_id for r in out) == {i: -(-len(own) // 128) for i, own in ids.items()}
    sequences = {}
    for r in out:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 128 + 1


def test_packing_empties_underfull_bins():
    assert len(pack([6, 4, 3, 3, 2, 2], 10)) == 2
    assert pack([], 10) == []


def test_quality_weights_hold_out(spark):
    draw = random.Random(2)
    good, poor = (["".join(draw.choice(letters) for _ in range(5)) for _ in range(60)] for letters in ("abcde", "vwxyz"))
    rows = [(i, " ".join(draw.choice(good if i % 2 else poor) for _ in range(40))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1)], "doc_id long, quality int")
    model = fit_weights(docs, labels, F.col("quality") == 1, [F.col("quality") == 0])
    weighted = log_weights(docs, model).checkpoint()
    weights = {r.doc_id: r.log_weight for r in weighted.collect()}
    held_out = [(weights[i] > 0) == (i % 2 == 1) for i in range(400, 600)]
    assert sum(held_out) >= 195 and weights[None] == weights[900] == 0
    assert importance_sample(weighted, 250).count() == 250


PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=x>Home</a> <a>News</a></nav>
<main><h1>A made-up   title</h1><p>First paragraph with enough words to be read as an article, &amp; more.</p><p>Second paragraph, which is also long enough to count.</p></main>
<div class="comments"><p>Nice post, I have read all of it and liked it!</p></div><footer>Copyright</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<nav><a>Menu</a></nav>")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    article = "A made-up title\nFirst paragraph with enough words to be read as an article, & more.\nSecond paragraph, which is also long enough to count."
    assert found == {1: article, 2: "", 3: "", 4: ""}


def test_minimum_cut():
    assert minimum_cut([5, -1, 4], [(0, 1, 3), (1, 2, 3)]) == [True, True, True]
    assert minimum_cut([5, -9], [(0, 1, 2)]) == [True, False]


def test_tokenizer_folder_comes_from_the_caller(tmp_path):
    (tmp_path / "t.json").write_text("{}")
    assert read_tokenizer("t.json", os.fspath(tmp_path)) == "{}"
