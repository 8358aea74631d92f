"""Exact median of similar rows in the time before, for every row.

A group is cut into bands of sizes and into periods of time, so a large one is spread over tasks.  Rows near
the end of a part are also sent to the next one, about half of all rows in the end.  In a part, rows come in
order of time, and only those still recent are kept in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pairs of a row and a similar one that are sorted at once.
PAIRS = 2_000_000


def medians(keys: np.ndarray, values: np.ndarray, asked: np.ndarray, steps: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and median of the ``values`` whose key is 1 to ``days`` below ``asked`` plus one of ``steps``.

    ``keys`` are in ascending order.
    """
    ends = asked[:, None] + steps
    first, last = np.searchsorted(keys, ends - days), np.searchsorted(keys, ends)
    held = last - first
    count, middle = held.sum(axis=1), np.full(len(asked), np.nan)
    begin, upto = 0, np.cumsum(count)
    while begin < len(asked):
        end = max(begin + 1, int(np.searchsorted(upto, upto[begin] - count[begin] + PAIRS, side="right")))
        n, runs = count[begin:end], held[begin:end].ravel()
        places = np.arange(runs.sum()) + np.repeat(first[begin:end].ravel() - np.cumsum(runs) + runs, runs)
        found = values[places]
        found = found[np.lexsort((found, np.repeat(np.arange(len(n)), n)))]
        some, start = n > 0, np.cumsum(n) - n
        low, high = (start + (n - 1) // 2)[some], (start + n // 2)[some]
        middle[begin:end][some] = 0.5 * found[low] + 0.5 * found[high]
        begin = end
    return count, middle


def with_recent_median(rows: DataFrame, group: Sequence[str], size: str, date: str, value: str, days: int, reach: int) -> DataFrame:
    """Add ``comparables`` and ``median``: number and exact median of ``value`` among similar rows of the ``days`` before.

    Similar rows have the same ``group`` and a whole ``size`` that differs by at most ``reach``.  Rows of one date are
    not compared.  The median is null without similar rows.
    """
    width, period = 10 * reach + 1, 4 * days
    length = period + days + 1
    day = F.coalesce(F.unix_date(date), F.lit(-1_000_000_000)).cast("long")  # undated rows are on a day of their own
    whole = F.col(size).cast("long")
    bands = F.sequence(F.floor((whole - reach) / width), F.floor((whole + reach) / width))
    periods = F.sequence(F.floor(day / period), F.floor((day + days) / period))
    parts = rows.select("*", F.explode(bands).alias("_band")).select("*", F.explode(periods).alias("_period"))
    in_band, in_period = whole - F.col("_band") * width, day - F.col("_period") * period
    parts = parts.select(
        "*", (in_band + reach).alias("_size"), (in_period + days).alias("_day"),
        (in_band.between(0, width - 1) & in_period.between(0, period - 1)).alias("_asks"))
    part, columns = [*group, "_band", "_period"], rows.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            old = 0 if kept is None else len(kept)
            table = (table if kept is None else pa.concat_tables([kept, table])).combine_chunks()
            starts = np.zeros(len(table), bool)
            for name in part:
                column = table.column(name)
                starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
            number = np.cumsum(starts)
            sold, values = table.column("_day").to_numpy(), table.column(value).to_numpy()
            keys = (number * (width + 2 * reach) + table.column("_size").to_numpy()) * length + sold
            order = np.argsort(keys, kind="stable")
            asks = np.flatnonzero(table.column("_asks").to_numpy()[old:]) + old
            asked, own = np.unique(keys[asks], return_inverse=True)
            count, middle = medians(keys[order], values[order], asked, np.arange(-reach, reach + 1) * length, days)
            out = table.select(columns).take(pa.array(asks))
            out = out.append_column("comparables", pa.array(count[own])).append_column(
                "median", pa.array(middle[own], mask=count[own] == 0))
            yield from out.to_batches()
            kept = table.filter(pa.array((number == number[-1]) & (sold >= sold[-1] - days)))

    schema = T.StructType([*rows.schema.fields, T.StructField("comparables", T.LongType()), T.StructField("median", T.DoubleType())])
    return parts.repartition(*part).sortWithinPartitions(*part, "_day").mapInArrow(compare, schema)
