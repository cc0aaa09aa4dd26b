"""Sets of whole numbers as bitmaps: a table of one bitmap per stretch of 32768 numbers.

Spark's bitmap functions build and merge them; a set of dense numbers takes one bit
per number, so a table of them is small enough to meet the rows instead of the rows
meeting it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 15


def stretch_of(number: Column) -> Column:
    """Which bitmap holds ``number`` (a long of either sign)."""
    return F.shiftright(number, BITS)


def bits_of(number: Column) -> Column:
    """Aggregate: the bitmap of all numbers of one stretch."""
    return F.bitmap_construct_agg(number.bitwiseAND(F.lit((1 << BITS) - 1)))


def holds(bits: Column, number: Column) -> Column:
    """Whether the bitmap of the number's stretch (null: none) holds it."""
    bit = number.bitwiseAND(F.lit((1 << BITS) - 1)).cast("int")
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, bit.bitwiseAND(F.lit(7))) == 1, F.lit(False))
