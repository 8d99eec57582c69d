"""Packing token sequences into as few fixed-length training sequences as possible.

Best-fit decreasing places the pieces; a local search then drains underfull
bins: it moves a piece, or exchanges one for one or two for one, whenever that
makes the fuller of two bins fuller, until bins fall empty. Groups of pieces
are packed side by side, and what their underfull bins hold is packed again
together, so that a group costs a fraction of a bin at most.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right, insort
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import slices, text_buffer
from touchline.llm.tokens import id_encoder
from touchline.session import ensure_checkpoint_dir

GROUP_ROWS = 20_000
SLACK = 4
ENCODED_BYTES = 1 << 20

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """Encode every whole text, add ``end_id``, and cut what exceeds ``capacity``.

    Returns doc_id, piece (from 0), start (ids before it), length and the CRC-32
    of its little-endian 32-bit ids. A null or empty text is ``end_id`` alone.
    """
    end, width = end_id.to_bytes(4, "little"), 4 * capacity

    def run(batches):
        encode = id_encoder(definition)
        for batch in slices(batches, limit=ENCODED_BYTES):
            data, bounds = text_buffer(batch.column("text"))
            raw, rows = data.tobytes(), []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]), strict=True):
                ids += end
                rows += [(doc_id, i, i * capacity, len(p := ids[i * width : (i + 1) * width]) // 4, zlib.crc32(p)) for i in range(-(-len(ids) // width))]
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place pieces, longest first, where they leave the least room; ``lengths`` must not exceed ``capacity``."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        at = bisect_right(room, (lengths[i], -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if free > lengths[i]:
            insort(room, (free - lengths[i], b))
    return bins


def _best_exchange(poor: list[int], full: list[int], free: int, lengths: list[int]) -> tuple[int, tuple, tuple] | None:
    """What to give from ``poor`` and take from ``full`` so that ``full`` gains most, at most ``free``."""
    given = {k: sorted((sum(lengths[i] for i in c), c) for c in combinations(poor, k)) for k in (1, 2)}
    best = None
    for taken, sizes in ((0, (1,)), (1, (1, 2)), (2, (1,))):
        for back in combinations(full, taken):
            own = sum(lengths[i] for i in back)
            for k in sizes:
                at = bisect_right(given[k], (own + free, (len(lengths),))) - 1
                if at >= 0 and (gain := given[k][at][0] - own) > (best[0] if best else 0):
                    best = gain, given[k][at][1], back
                    if gain == free:
                        return best
    return best


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers, none over ``capacity``."""
    bins = _best_fit(lengths, capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    least = -(-sum(lengths) // capacity)
    stuck: set[int] = set()
    used = len(bins)
    while used > least and (left := [b for b in range(len(bins)) if 0 < fill[b] < capacity and b not in stuck]):
        poor = min(left, key=fill.__getitem__)
        for b in sorted((b for b in range(len(bins)) if fill[poor] <= fill[b] < capacity and b != poor), key=fill.__getitem__, reverse=True):
            while bins[poor] and (found := _best_exchange(bins[poor], bins[b], capacity - fill[b], lengths)):
                gain, given, back = found
                bins[poor] = [i for i in bins[poor] if i not in given] + [*back]
                bins[b] = [i for i in bins[b] if i not in back] + [*given]
                fill[poor], fill[b] = fill[poor] - gain, fill[b] + gain
            if not bins[poor]:
                used -= 1
                break
        else:
            stuck.add(poor)
    return [b for b in bins if b]


def _packed(capacity: int, first: int) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        lengths = rows.column("length").to_pylist()
        group = rows.column("part")[0].as_py()
        number, offset, fill = (np.zeros(len(lengths), np.int64) for _ in range(3))
        for b, members in enumerate(pack(lengths, capacity)):
            at = 0
            for i in members:
                number[i], offset[i] = first + (group << 20) + b, at
                at += lengths[i]
            fill[members] = at
        keep = rows.drop_columns(["part"])
        for name, values in (("sequence_id", number), ("offset", offset), ("fill", fill)):
            keep = keep.append_column(name, pa.array(values))
        return keep

    return run


def best_fit_packing(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have doc_id, piece, and length from 1 to ``capacity``.

    All other columns come back as they are. Repeated rows and null ids are
    packed like others. Sequences have no gaps; their numbers mean nothing.
    Bins with more than SLACK ids of room are packed again with those of other
    groups, for as long as their number at least halves.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    left = pieces.checkpoint()
    columns, rows, done, level = left.columns, left.count(), [], 0
    while True:
        groups = max(1, math.ceil(rows / GROUP_ROWS))
        part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(groups))
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema)
        packed = (
            left.withColumn("part", part)
            .groupBy("part")
            .applyInArrow(_packed(capacity, level << 56), f"{kinds}, sequence_id long, offset long, fill long")
            .checkpoint()
        )
        room = packed.where(F.col("fill") < capacity - SLACK)
        again = room.count() if groups > 1 else 0
        if not again or again > rows / 2:
            done.append(packed)
            break
        done.append(packed.where(F.col("fill") >= capacity - SLACK))
        left, rows, level = room.select(*columns), again, level + 1
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.drop("fill")
