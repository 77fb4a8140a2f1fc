"""A filter that drops most rows a join would not match, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import stored

#: Bits of the filter per value. One in eight rows without a match still passes.
BITS_PER_VALUE = 8
#: The filter takes 128 MB at most. With more values it lets more rows pass; the join after it decides in any case.
LARGEST_BITS = 30
#: Bits in one row of the filter, as Spark's bitmap functions cut them.
_PIECE_BITS = 15


def mark_possible(df: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``, which is false only where ``column`` is certainly not in ``values``.

    ``column`` holds hashes as bigint, ``values`` is a stored table with one such column. The hashes' low bits
    are kept as a bitmap, broadcast in pieces.
    """
    size = min(max((BITS_PER_VALUE * values.count()).bit_length(), _PIECE_BITS), LARGEST_BITS)

    def place(value: Column) -> tuple[Column, Column]:
        slot = value.bitwiseAND(F.lit((1 << size) - 1))
        return F.shiftright(slot, _PIECE_BITS), slot.bitwiseAND(F.lit((1 << _PIECE_BITS) - 1))

    piece, bit = place(F.col(values.columns[0]))
    bitmaps = values.groupBy(piece.alias("_piece")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    eight = F.transform(F.sequence(F.lit(0), F.lit(511)), lambda i: F.conv(F.hex(F.substring("bits", 8 * i + 1, F.lit(8))), 16, -10).cast("long"))
    words = stored(bitmaps.select("_piece", eight.alias("_words")), "filter")

    piece, bit = place(F.col(column))
    # The bytes of a word stand in reading order, the bits of a byte from the lowest on.
    found = F.getbit(F.get("_words", F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).bitwiseXOR(F.lit(56)).cast("int")) == 1
    joined = df.withColumn("_at", piece).join(F.broadcast(words), F.col("_at") == F.col("_piece"), "left")
    return joined.select(*df.columns, F.coalesce(found, F.lit(False)).alias(flag))


def keep_possible(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` may be in ``values``; see :func:`mark_possible`."""
    return mark_possible(df, column, values, "_possible").where("_possible").drop("_possible")
