"""Benchmark passages inside documents, found by SimHash.

Windows as long as a benchmark item get a 64-bit SimHash of their word
shingles. Fingerprints within RADIUS bits agree to within RADIUS // BLOCKS bits
on some 16-bit block, so one table for each block names every item to compare.
Exact weighted similarity of the shingles then decides.

A window can only be similar to an item if it shares a shingle with it, at
about the same place. So windows are laid where a shingle of the item occurs,
and the rest of the text needs no fingerprint.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import mix, shingles, slices, words

SIZE = 5
PERCENT = 80
BLOCKS = 4
# Similar shingle sets (0.8) differ in 10 bits on average; more than this many are a one in a million case.
RADIUS = 23
ITEMS_AT_ONCE = 20_000

FOUND = "doc_id long, item_id long, word_start long, n_words int, similarity double"


def fingerprint(hashes: np.ndarray) -> np.uint64:
    """SimHash of shingle hashes; a repeated shingle weighs more."""
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    return np.bitwise_or.reduce((2 * bits.sum(axis=0) > len(hashes)).astype(np.uint64) << np.arange(64, dtype=np.uint64))


class ItemIndex:
    """Shingles, counts and fingerprints of benchmark items, with a Hamming table for each 16-bit block."""

    def __init__(self, ids: list, texts: list[str]):
        hashes, bounds = words(pa.array(texts, pa.string()))
        grams, ends = shingles(hashes, bounds, SIZE)
        self.ids, self.n_words = ids, np.diff(bounds)
        self.counts = [Counter(grams[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.prints = np.array([fingerprint(grams[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], np.uint64)
        order = np.argsort(grams, kind="stable")
        item = np.repeat(np.arange(len(ids)), np.diff(ends))
        self.grams, self.items, self.places = grams[order], item[order], (np.arange(len(grams)) - ends[item])[order]
        self.shortest = sorted({int(n) for n in self.n_words if 0 < n < SIZE})
        self.blocks = [((self.prints >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.uint16) for k in range(BLOCKS)]

    def near(self, mark: np.uint64) -> np.ndarray:
        """Whether each item's fingerprint is within RADIUS of ``mark``; only items close on some block are compared."""
        close = np.zeros(len(self.prints), bool)
        for k, block in enumerate(self.blocks):
            close |= np.bitwise_count(block ^ np.uint16((int(mark) >> (16 * k)) & 0xFFFF)) <= RADIUS // BLOCKS
        close[close] = np.bitwise_count(self.prints[close] ^ mark) <= RADIUS
        return close

    def windows(self, grams: np.ndarray, at: np.ndarray) -> set[tuple[int, int]]:
        """Items and the word where a window for them begins, for each of ``grams`` (at word ``at``) that an item has."""
        low, high = np.searchsorted(self.grams, grams), np.searchsorted(self.grams, grams, "right")
        hits = np.flatnonzero(high > low)
        return {(int(self.items[e]), max(0, int(at[h] - self.places[e]))) for h in hits for e in range(low[h], high[h])}

    def best(self, hashes: np.ndarray) -> dict[int, tuple[float, int]]:
        """For each item that one text contains, the highest similarity and where that window begins."""
        found: dict[int, tuple[float, int]] = {}
        near: dict[tuple[int, int], tuple[np.ndarray, Counter]] = {}
        starts = set()
        for size in (*self.shortest, SIZE):
            if len(hashes) >= size:
                runs = np.lib.stride_tricks.sliding_window_view(hashes, size)
                grams = shingles(runs.reshape(-1), np.arange(len(runs) + 1) * size, SIZE)[0]
                known = np.flatnonzero(np.isin(grams, self.grams))
                starts |= self.windows(grams[known], known)
        for item, start in sorted(starts):
            n = int(self.n_words[item])
            if (start, n) not in near:
                own = hashes[start : start + n]
                grams = shingles(own, np.array([0, len(own)]), SIZE)[0]
                near[start, n] = self.near(fingerprint(grams)), Counter(grams.tolist())
            close, counts = near[start, n]
            if close[item]:
                shared = (counts & self.counts[item]).total()
                whole = (counts | self.counts[item]).total()
                if 100 * shared >= PERCENT * whole and shared / whole > found.get(item, (0.0, 0))[0]:
                    found[item] = shared / whole, start
        return found


def _searched(index: ItemIndex):
    # One bit for each value of a shingle's low bits clears most texts without a search.
    low = np.zeros(1 << 22, bool)
    low[(index.grams & np.uint64(len(low) - 1)).astype(np.int64)] = True

    def run(batches):
        for batch in slices(batches):
            hashes, bounds = words(batch.column("text"))
            grams, ends = shingles(hashes, bounds, SIZE)
            hit = np.flatnonzero(low[(grams & np.uint64(len(low) - 1)).astype(np.int64)])
            hit = hit[np.isin(grams[hit], index.grams)]
            some = range(batch.num_rows) if index.shortest else np.unique(np.searchsorted(ends, hit, "right") - 1)
            ids, rows = batch.column("doc_id"), []
            for r in some:
                for item, (similarity, start) in index.best(hashes[bounds[r] : bounds[r + 1]]).items():
                    rows.append((ids[int(r)].as_py(), index.ids[item], start, int(index.n_words[item]), similarity))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "word_start", "n_words", "similarity"])

    return run


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains, with the most similar window.

    A document contains an item when a window of the item's length in words has
    a weighted Jaccard similarity of 0.8 or more of five-word shingles (shorter
    texts are one shingle); word_start is where it begins. Items without words
    match nothing. Repeated rows and null ids come back as they are. Documents
    are read once for every ITEMS_AT_ONCE benchmark items, so neither table
    needs to fit in memory.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found, ids, texts = docs.sparkSession.createDataFrame([], FOUND), [], []
    rows = benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(F.col("item_id").cast("long"), "text")

    def add(found: DataFrame) -> DataFrame:
        return found.unionByName(docs.mapInArrow(_searched(ItemIndex(list(ids), list(texts))), FOUND))

    for row in rows.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == ITEMS_AT_ONCE:
            found = add(found)
            ids.clear()
            texts.clear()
    return add(found) if ids else found
