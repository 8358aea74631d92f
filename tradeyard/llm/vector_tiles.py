"""Searching all vectors for a set of queries, tile by tile.

Vectors are dealt to cells and queries to chunks of bounded size.  Each pair of a cell and a chunk is
one group that a task searches with matrix products, returning every query's best rows of that cell; a
ranking over those gives the result.  No group grows with the table, whatever the vectors hold.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELL_ROWS, CHUNK_ROWS = 8192, 16384

#: (query ids, query vectors, ids, vectors, k) -> (query ids, ids, scores) of each query's k best rows
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def search(vectors: DataFrame, is_query: Column, k: int, best: Search, score_type: str) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` best rows of ``vectors`` for each query.

    ``vectors`` has ``vec_id`` and ``embedding``, all usable.  Only vectors of the query's length are
    compared with it.  Higher scores are better, and ties go to the smaller id.
    """
    rows = vectors.select("vec_id", "embedding", F.size("embedding").alias("dims"), is_query.alias("query"))
    count = rows.agg(F.count("*").alias("all"), F.count_if("query").alias("queries")).first()
    cells, chunks = max(1, ceil(count["all"] / CELL_ROWS)), max(1, ceil(count["queries"] / CHUNK_ROWS))
    part = F.xxhash64("vec_id")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.withColumn("query", F.lit(False)).withColumn("cell", F.pmod(part, F.lit(cells)).cast("int")).withColumn("chunk", each(chunks))
    queries = rows.where("query").withColumn("chunk", F.pmod(part, F.lit(chunks)).cast("int")).withColumn("cell", each(cells))

    def tile(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("vec_id").to_numpy()
        matrix = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        asks = table.column("query").to_numpy()
        sides = []
        for side in (asks, ~asks):
            own, first = np.unique(ids[side], return_index=True)  # rows that repeat an id count once
            sides += [own, matrix[side][first]]
        found = best(*sides, k) if len(sides[0]) and len(sides[2]) else (np.zeros(0, np.int64),) * 3
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]}).cast(pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if score_type == "long" else pa.float64())]))

    found = candidates.unionByName(queries).groupBy("cell", "chunk", "dims").applyInArrow(tile, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
