"""Ruling out rows that a join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map.
MARKED_BITS = 1 << 26


def _place(column: str) -> Column:
    return F.xxhash64(column).bitwiseAND(MARKED_BITS - 1)


def marked_bits(wanted: DataFrame, column: str) -> DataFrame:
    """A bitmap of the values in ``column``, 64 bits to a row, in which a value's place is a hash of it.

    It never has more than a million rows; the more values there are to mark, the fewer others it can rule out.
    """
    places = wanted.select(_place(column).alias("place"))
    return places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits"))


def likely_rows(rows: DataFrame, column: str, wanted: DataFrame, anyway: Column | None = None) -> DataFrame:
    """``rows`` without most of those whose ``column`` has no equal in ``wanted``; rows stay where ``anyway`` holds.

    ``wanted`` should be a table that was written, as it is read once more.
    """
    marked = F.getbit("bits", _place(column).bitwiseAND(63)) == 1
    looked_up = rows.join(F.broadcast(marked_bits(wanted, column)), F.shiftright(_place(column), 6) == F.col("word"), "inner" if anyway is None else "left")
    return looked_up.where(marked if anyway is None else anyway | marked).select(*rows.columns)
