"""Which documents models may learn from; the others are held out to measure them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for about a third of all ids, by their checksum."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
