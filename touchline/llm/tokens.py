"""Token counts and token ids of whole texts, encoding each distinct piece of text once.

Byte-level tokenizers never merge across a space that follows text, so a text
falls apart into pre-tokens there. Counting tokens then takes three steps: list
the distinct pre-tokens of a block of documents with their places, count the
pieces of those not met before, and join the counts back to the places to sum
them by document. No ids are built, and texts never leave the task that reads them.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import hash_spans, slices, text_buffer

BLOCK_BYTES = 8 << 20
ENCODED_AT_ONCE = 50_000
FLUSH_TOKENS = 4 << 20
CACHED_COUNTS = 800_000
CACHED_PIECES = 200_000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON definition of a tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition; a Python worker builds it once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def pretoken_starts(data: np.ndarray, bounds: np.ndarray, special: Iterable[str] = ()) -> np.ndarray:
    """Where pre-tokens begin: at rows, and at spaces before anything but space or a special string.

    A lead byte shared with Unicode spaces is taken for one; the pre-token is then just longer.
    """
    opens = np.ones(256, bool)
    opens[:33] = False
    opens[[0xC2, 0xE1, 0xE2, 0xE3, *(s.encode()[0] for s in special)]] = False
    first = np.zeros(len(data), bool)
    first[:-1] = (data[:-1] == 32) & opens[data[1:]]
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    first[inner - 1] &= data[inner - 1] != 32
    first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(first)


def first_key(block: int) -> int:
    """The key of a block's first row; keys are unique over all tasks."""
    return (TaskContext.get().partitionId() << 36) + (block << 16)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each distinct key begins in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else order


def sum_by_row(parts: Iterable[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Add up values by row key over (keys, values...) parts, letting go of what exceeds FLUSH_TOKENS."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0

    def summed():
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        keys, at = np.unique(columns[0], return_inverse=True)
        return (keys, *(np.bincount(at, c, len(keys)) for c in columns[1:]))

    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= FLUSH_TOKENS:
            yield summed()
            held, size = [], 0
    if held:
        yield summed()


def _piece_counts(definition: str) -> Callable[[list[bytes]], np.ndarray]:
    """A function from distinct pre-tokens to their numbers of tokens; it remembers up to CACHED_COUNTS pre-tokens."""
    tokenizer, known = load_tokenizer(definition), {}

    def count(pretokens: list[bytes]) -> np.ndarray:
        if len(known) > CACHED_COUNTS:
            known.clear()
        new = [p for p in pretokens if p not in known]
        for at in range(0, len(new), ENCODED_AT_ONCE):
            some = new[at : at + ENCODED_AT_ONCE]
            known.update(zip(some, map(len, tokenizer.encode_batch_fast([p.decode() for p in some], add_special_tokens=False)), strict=True))
        return np.fromiter(map(known.__getitem__, pretokens), np.int64, len(pretokens))

    return count


def token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes (UTF-8) and n_tokens, one row for each row of ``docs``.

    ``definition`` is the JSON text of a byte-level tokenizer; counts are those
    of encoding each text at once without added special tokens. A null text is
    empty and has no tokens; repeated rows and null ids are returned as they
    come. Columns other than doc_id and text are ignored.
    """
    special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]

    def run(batches):
        count = _piece_counts(definition)
        for batch in slices(batches, limit=BLOCK_BYTES):
            data, bounds = text_buffer(batch.column("text"))
            starts = pretoken_starts(data, bounds, special)
            order, begins = grouped(hash_spans(data, starts))
            ends, raw = np.append(starts[1:], len(data)), data.tobytes()
            first = order[begins]
            pieces = count([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
            by_place = np.empty(len(starts), np.int64)
            by_place[order] = np.repeat(pieces, np.diff(np.append(begins, len(starts))))
            sums = np.concatenate([[0], np.cumsum(by_place)])
            n_tokens = np.diff(sums[np.searchsorted(starts, bounds)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(n_tokens)], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def _byte_letters() -> dict[int, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(rest)}


def id_encoder(definition: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from texts to their token ids, little-endian 32-bit.

    It is for byte-level tokenizers that lower-case, drop white space and keep
    letters apart from punctuation, as word_bpe_49k does. They treat each word
    alone, so every distinct word is encoded once and then looked up. A Latin
    word's letters go to the BPE model directly and are shared by all its
    spellings with capitals and closing punctuation; other words take the whole
    tokenizer. Both tables of words are emptied when they exceed CACHED_PIECES.
    """
    tokenizer, known, stems, letters = load_tokenizer(definition), {}, {}, _byte_letters()
    latin = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([.,!?;:%$#*&|]*)")
    tokenize = tokenizer.model.tokenize

    def whole(word: bytes) -> bytes:
        return np.array(tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def one(word: bytes) -> bytes:
        if not (parts := latin.fullmatch(word)):
            return whole(word)
        stem, tail = parts[1].decode().lower(), parts[2]
        if (ids := stems.get(stem)) is None:
            ids = stems[stem] = array("I", [t.id for t in tokenize(stem.encode().decode("latin-1").translate(letters))]).tobytes()
        if tail and tail not in stems:
            stems[tail] = whole(tail)
        return ids + stems[tail] if tail else ids

    def encode(texts: list[bytes]) -> list[bytes]:
        for table in (known, stems):
            if len(table) > CACHED_PIECES:
                table.clear()
        split = [t.split() for t in texts]
        for word in set().union(*split).difference(known):
            known[word] = one(word)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode
