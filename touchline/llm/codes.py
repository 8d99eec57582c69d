"""Compressing vectors to short codes: product quantization in whole numbers.

A vector is cut into parts and each part is replaced by the number of its
nearest codebook entry. Nearest entries are found in the Walsh-Hadamard domain:
the transform keeps squared distances up to a known factor and gathers most of
them in the first coefficients, so most entries drop out after a few. All
arithmetic is on integers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
FIRST_COEFFICIENTS = 2
BATCH_ROWS = 20_000
BROADCAST_LABELS = 100_000


def hadamard(size: int) -> np.ndarray:
    """Walsh-Hadamard matrix for a power of two, rows in order of their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix) != 0).sum(1), kind="stable")]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry, ties to the lower one, and the squared distance; all exact integers."""
    width = rows.shape[1]
    size = 1 << max(0, width - 1).bit_length()
    turn = hadamard(size)[:, :width]
    a, b = rows @ turn.T, entries @ turn.T
    sums = sum((a[:, i, None] - b[None, :, i]) ** 2 for i in range(min(FIRST_COEFFICIENTS, size)))
    bound = ((a - b[sums.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for i in range(FIRST_COEFFICIENTS, size):
        sums = sums + (a[row, i] - b[entry, i]) ** 2
        left = sums <= bound[row]
        row, entry, sums = row[left], entry[left], sums[left]
    order = np.lexsort((entry, sums, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return entry[first], sums[first] // size


def _parts(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their scaled vectors as (row, part, position), the last part filled with zeros."""
    for at in range(0, batch.num_rows, BATCH_ROWS):
        rows = batch.slice(at, BATCH_ROWS)
        values = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
        filled = np.zeros((rows.num_rows, PARTS * width), np.int64)
        filled[:, : values.shape[1]] = values
        yield rows, filled.reshape(-1, PARTS, width)


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def run(batches):
        totals, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, values in _parts(batch, width):
                for p in range(parts):
                    code = nearest(values[:, p], books[p])[0]
                    np.add.at(totals[p], code, values[:, p])
                    counts[p] += np.bincount(code, minlength=entries)
        p, e = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(p), pa.array(e), pa.array(counts[p, e]), pa.array(list(totals[p, e]), pa.list_(pa.int64()))],
            names=["part", "entry", "rows", "totals"],
        )

    sums = vectors.mapInArrow(run, "part long, entry long, rows long, totals array<long>").groupBy("part", "entry")
    found = sums.agg(F.sum("rows").alias("rows"), *[F.sum(F.col("totals")[i]) for i in range(width)])
    books = books.copy()
    for part, entry, rows, *totals in found.collect():  # one row for each codebook entry
        books[part, entry] = [t // rows for t in totals]
    return books


def compress_vectors(table: DataFrame) -> DataFrame:
    """Code, error and codebook digest of every usable vector: vec_id, label, code, error, label_error, codebooks_sha256.

    Each component x counts as floor(4096 * x). Codebooks start from the 16
    smallest vec_ids (all rows, if there are fewer) and improve for 6 rounds.
    ``code`` has two hex digits for each of 8 parts, ``error`` is the squared
    distance that the code leaves, ``label_error`` its sum over the row's label,
    null labels together. The digest covers all entries' components.

    Rows are left out if the vector is null or holds a null, non-finite or huge
    component (where sums of squares would leave 64 bits; above 30,000 for
    vectors of up to 64), or if its length is not that of the smallest usable
    vec_id. Repeated rows each count and come back. Other columns are ignored.
    """
    ensure_checkpoint_dir(table.sparkSession)
    rows = table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x")).where("size(x) > 0")
    finite = F.forall("x", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    first = rows.where(finite).orderBy("vec_id", "x").select(F.size("x")).first()
    length = first[0] if first else PARTS
    width = -(-length // PARTS)
    limit = float((1 << 30) // (1 << (width - 1).bit_length()))
    small = F.forall("x", lambda x: F.coalesce(F.abs(x * SCALE) < limit, F.lit(False)))
    scaled = F.transform("x", lambda x: F.floor(x * SCALE).cast("int"))
    vectors = rows.where(small & (F.size("x") == length)).select("vec_id", "label", scaled.alias("vector")).checkpoint()

    start = [r[0] for r in vectors.orderBy("vec_id", "vector").limit(ENTRIES).select("vector").collect()]
    books = np.zeros((len(start), PARTS * width), np.int64)
    books[:, :length] = start or books[:, :length]
    books = books.reshape(len(start), PARTS, width).transpose(1, 0, 2)
    for _ in range(ROUNDS if start else 0):
        books = _improved(vectors, books)

    def run(batches):
        for batch in batches:
            for kept, values in _parts(batch, width):
                found = [nearest(values[:, p], books[p]) for p in range(PARTS)]
                codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
                error = sum(distance for _, distance in found)
                yield pa.RecordBatch.from_arrays(
                    [kept.column("vec_id"), kept.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)],
                    names=["vec_id", "label", "code", "error"],
                )

    kinds = dict(vectors.dtypes)
    coded = vectors.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long").checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).drop("_label").withColumn("codebooks_sha256", F.lit(digest))
