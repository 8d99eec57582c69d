"""Words and shingles of whole Arrow columns, hashed in numpy straight from the column's buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. Nothing here loops over words
in Python, so a task gets through tens of megabytes of text a second.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
_PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def row_key(text_hash: Column | None = None) -> Column:
    """Key of a row by its doc_id and text, so that rows without an id or with a repeated one stay apart.

    Pass ``text_hash``, the xxhash64 of text, where the text itself is gone.
    """
    return F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text") if text_hash is None else text_hash)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_LOWER_CODES[WHITE] = 0
_powers: dict[str, np.ndarray] = {}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            row = np.full(max(n, _PIECE), base, np.uint64)
            row[0] = 1
            _powers[name] = np.multiply.accumulate(row)
    return _powers["up"], _powers["down"]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes laid end to end, and where each row begins and ends; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into ones with at most ``limit`` bytes of text, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends, at = text_buffer(batch.column(column))[1], 0
        while at < batch.num_rows:
            to = max(at + 1, min(int(np.searchsorted(ends, ends[at] + limit, "right")) - 1, at + 65_536))
            yield batch.slice(at, to - at)
            at = to


def hash_spans(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Hash the spans of ``data`` that begin at ``starts`` and reach to the next start or the end."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _PIECE)) - 1)
        end = starts[to] if to < len(starts) else len(data)
        up, down = _powers_to(int(end - starts[at]))
        own = starts[at:to] - starts[at]
        out[at:to] = np.add.reduceat(codes[data[starts[at] : end]] * up[: end - starts[at]], own) * down[own]
        at = to
    return mix(out)


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin; a word never crosses from one row into the next."""
    filled = ~WHITE[data]
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    rows = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[rows] = filled[rows]
    return np.flatnonzero(first)


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column in order, and where each row's words begin and end."""
    data, bounds = text_buffer(column)
    starts = word_starts(data, bounds)
    return hash_spans(data, starts, _LOWER_CODES), np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, row by row, with each row's bounds.

    A row with fewer words has one shingle, the whole row; a row without words has none.
    """
    rolled = hashes
    for k in range(1, size):
        rolled = rolled[: max(0, len(hashes) - k)] * _STEP + hashes[k:]
    own = np.zeros(len(hashes), np.uint64)
    own[: len(rolled)] = rolled
    counts = np.diff(bounds)
    valid = np.ones(len(hashes), bool)
    for k in range(1, size):
        at = bounds[1:][counts >= k] - k
        valid[at] = False
    for n in range(1, size):
        at = bounds[:-1][counts == n]
        short = np.zeros(len(at), np.uint64)
        for k in range(n):
            short = short * _STEP + hashes[at + k]
        own[at], valid[at] = short + np.uint64(n), True
    totals = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(own[valid]), np.concatenate([[0], np.cumsum(totals)])
