"""Strings of LENGTH bytes that an earlier document has too, removed from all later ones.

Suffixes are sampled so that equal strings are sampled at equal places, as with
a difference cover, but by content instead of position, which takes a quarter
of the samples. A sample is the run of strings that have the same least gram.
Runs are named by fingerprint, names are sorted by a shuffle, and a run whose
whole text an earlier document has is settled at once. Only where runs share
a gram but differ at their ends are the single strings inside them compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.text import _CODES, _powers_to, mix, slices, text_buffer
from touchline.session import ensure_checkpoint_dir

LENGTH = 50
GRAM = 20
# A bit for each gram that several documents may share. Its size is fixed: a full filter lets more runs through.
FILTER_BITS = 28
PART_BITS = 20


def _fingerprints(data: np.ndarray):
    """A function that hashes data[start : start + size] for arrays of starts and sizes."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return lambda start, size: mix((sums[start + size] - sums[start]) * down[start] + np.uint64(1))


def _runs(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Gram, fingerprint, row, start in the row and length of each run of strings with the same least gram."""
    data, bounds = text_buffer(column)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, k) for k in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    named = _fingerprints(data)
    least, width, grams = named(np.arange(len(data) - GRAM + 1), GRAM), 1, LENGTH - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    row = np.searchsorted(bounds, np.arange(n), "right") - 1
    inside = np.arange(n) + LENGTH <= bounds[row + 1]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (row[1:] != row[:-1]) | (least[1:] != least[:-1])
    starts = np.flatnonzero(first)
    last = np.append(np.flatnonzero(inside), n)
    ends = np.append(starts[1:], n)
    ends = last[np.searchsorted(last, ends) - 1] + LENGTH
    return least[starts], named(starts, ends - starts), row[starts], starts - bounds[row[starts]], ends - starts


def _slots(batches):
    """The filter bits of each document's grams, by part of the filter."""
    for batch in slices(batches):
        gram, _, row, _, _ = _runs(batch.column("text"))
        pairs = np.unique(((gram >> np.uint64(64 - FILTER_BITS)).astype(np.int64) << 20) | (row & 0xFFFFF))
        slots = pairs >> 20
        ends = np.searchsorted(slots, np.arange((1 << (FILTER_BITS - PART_BITS)) + 1) << PART_BITS)
        filled = np.flatnonzero(np.diff(ends))
        inside = (slots & ((1 << PART_BITS) - 1)).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array([inside[ends[p] : ends[p + 1]].tobytes() for p in filled], pa.binary())], names=["part", "slots"])


def _repeated_slots(batches):
    """One part of the filter: the bits that at least two documents set. Batches of the part come one by one."""
    part, once, twice = None, np.zeros(1 << PART_BITS, bool), np.zeros(1 << PART_BITS, bool)
    for batch in batches:
        for slots in batch.column("slots"):
            slots = np.frombuffer(slots.as_buffer(), np.uint32)
            twice[slots[once[slots]]] = True
            twice[slots[1:][slots[1:] == slots[:-1]]] = True
            once[slots] = True
        part = batch.column("part")[0] if batch.num_rows else part
    yield pa.RecordBatch.from_arrays([pa.array([part.as_py()], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], names=["part", "bits"])


def _shared_runs(shared):
    def run(batches):
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in slices(batches):
            gram, whole, row, start, length = _runs(batch.column("text"))
            slot = (gram >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            at = np.flatnonzero((bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1)
            taken = pa.array(row[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[at].view(np.int64)), pa.array(whole[at].view(np.int64)), batch.column("rank").take(taken), batch.column("row").take(taken), pa.array(start[at], pa.int32()), pa.array(length[at], pa.int32())],
                names=["gram", "whole", "rank", "row", "start", "length"],
            )

    return run


def _strings(batches):
    """Fingerprint and place of every string inside the listed runs of a text."""
    for batch in batches:
        for text, rank, row, runs in zip(*(batch.column(c) for c in ("text", "rank", "row", "runs")), strict=True):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            at = np.unique(np.concatenate([np.arange(r["start"], r["start"] + r["length"] - LENGTH + 1) for r in runs.as_py()]))
            n = len(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_fingerprints(data)(at, LENGTH).view(np.int64)), pa.array(np.full(n, rank.as_py())), pa.array(np.full(n, row.as_py())), pa.array(at, pa.int32())], names=["string", "rank", "row", "start"]
            )


def _removed(batches):
    """Take the spans out of each text."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    for whole in batches:
        for batch in slices([whole]):
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for s in spans or ():
                    change[s["start"]] += 1
                    change[s["start"] + s["length"]] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                begins = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((doc_id, len(data), int(gone.sum()), begins, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove every byte of a string of LENGTH bytes that also starts in a document with a smaller doc_id.

    Strings are judged on the input, within documents, as UTF-8 bytes. Returns
    one row for each row of ``docs``: doc_id, n_bytes, n_removed, n_spans
    (unbroken removed parts), kept_sha256 of the remaining bytes, and kept_text,
    which leaves out characters that lost some of their bytes. A null text is
    empty. Rows with the same doc_id take nothing from each other; rows without
    one count as last. Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumns({"row": F.xxhash64("doc_id", "text"), "rank": F.coalesce("doc_id", F.lit(2**63 - 1))})
    parts = 1 << (FILTER_BITS - PART_BITS)
    bits = np.zeros((parts, 1 << (PART_BITS - 3)), np.uint8)
    found = docs.select("text").mapInArrow(_slots, "part int, slots binary").groupBy("part")
    for part in found.applyInArrow(lambda t: pa.Table.from_batches(_repeated_slots(t.to_batches())), "part int, bits binary").toLocalIterator():
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(bits.tobytes())

    runs = rows.mapInArrow(_shared_runs(shared), "gram long, whole long, rank long, row long, start int, length int")
    # Runs and strings are shuffled once each and judged where they lie.
    whole, gram = Window.partitionBy("gram", "whole"), Window.partitionBy("gram")
    judged = runs.repartition("gram").withColumn("first", F.min("rank").over(whole))
    judged = judged.withColumn("split", F.min("first").over(gram) < F.max("first").over(gram)).where("split or rank > first")
    span, later = F.struct("start", "length"), F.col("rank") > F.col("first")
    found = judged.groupBy("row").agg(F.collect_set(F.when(later, span)).alias("spans"), F.collect_set(F.when(~later, span)).alias("runs")).checkpoint()
    ends = found.where(F.size("runs") > 0).select("row", "runs")
    strings = rows.select("row", "rank", "text").join(ends, "row").dropDuplicates(["row"]).mapInArrow(_strings, "string long, rank long, row long, start int")
    single = strings.withColumn("first", F.min("rank").over(Window.partitionBy("string"))).where("rank > first")
    single = single.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(LENGTH).alias("length"))).alias("spans"))
    gone = found.select("row", "spans").union(single).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    kind = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return rows.join(gone, "row", "left").select("doc_id", "text", "spans").mapInArrow(_removed, kind)
