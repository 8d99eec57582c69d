"""Fixed-size bit filters over hashes of values, in built-in column functions.

A filter says of a value "surely absent" or "perhaps present". Rows without a
partner are dropped where they are read instead of being shuffled. A filter has
2**28 bits (32 MB) whatever the size of the data, so it can be broadcast; on far
larger data it lets more rows through, and results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A bitmap aggregate holds 2**15 bits. Each is cut into 8 pieces, since a lookup copies the piece it reads.
_BITMAP_BITS, _PIECES = 15, 8


def _field(key: Column, skipped: int, width: int) -> Column:
    """``width`` bits of a hash after its ``skipped`` highest ones."""
    return F.shiftrightunsigned(key, 64 - skipped - width).bitwiseAND((1 << width) - 1)


def bit_filter(values: DataFrame) -> DataFrame:
    """A filter for the values of the only column of ``values``."""
    key = F.xxhash64(values.columns[0])
    bitmaps = values.groupBy(_field(key, 0, 13).alias("bucket")).agg(F.bitmap_construct_agg(_field(key, 13, _BITMAP_BITS)).alias("bitmap"))
    size = (1 << _BITMAP_BITS) // 8 // _PIECES
    piece = F.explode(F.sequence(F.lit(0), F.lit(_PIECES - 1)))
    return (
        bitmaps.select("bucket", "bitmap", piece.alias("at"))
        .select((F.col("bucket") * _PIECES + F.col("at")).alias("_piece"), F.substring("bitmap", F.col("at") * size + 1, F.lit(size)).alias("_bits"))
        .checkpoint()
    )


def perhaps_in(rows: DataFrame, column: str, present: DataFrame) -> DataFrame:
    """The rows whose value in ``column`` may be in the filter ``present``; none that is in it gets lost."""
    key = F.xxhash64(column)
    bit = _field(key, 16, 12)
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), bit.bitwiseAND(7).cast("int") + 1)) != 0
    return rows.join(F.broadcast(present), _field(key, 0, 16) == F.col("_piece")).where(is_set).select(*rows.columns)
