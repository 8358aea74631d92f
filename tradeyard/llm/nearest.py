"""Nearest neighbours by inner product, from 8-bit products with error bounds.

Vectors are rounded to 8-bit components.  A product of the rounded matrices gives every inner product
within a bound that follows from the lengths of the rounding errors.  Pairs whose upper bound reaches
the k-th best lower bound survive; their inner products are computed in double precision, and heaps
merge the results of the tiles.  Nothing near enough can be missed.

Null, empty and zero vectors and those with null or non-finite components take no part.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.llm.storage import read
from tradeyard.llm.vector_tiles import search, usable

TILE_QUERIES, TILE_ROWS, PAIRS_AT_ONCE = 256, 2048, 100_000


class Rounded:
    """Vectors as 8-bit components times a scale, with the length of what rounding changed."""

    def __init__(self, matrix: np.ndarray):
        self.exact = matrix
        self.scale = np.abs(matrix).max(axis=1) / 127
        self.whole = np.rint(matrix / self.scale[:, None]).astype(np.int8)
        near = self.whole * self.scale[:, None]
        self.error = np.linalg.norm(matrix - near, axis=1)
        self.length, self.near_length = np.linalg.norm(matrix, axis=1), np.linalg.norm(near, axis=1)
        # float products of small whole numbers are exact, and quicker than integer ones
        self.factors = self.whole.astype(np.float32 if matrix.shape[1] <= 1024 else np.float64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired rows in double precision."""
    parts = range(0, len(a), PAIRS_AT_ONCE)
    return np.concatenate([np.einsum("ij,ij->i", a[p : p + PAIRS_AT_ONCE], b[p : p + PAIRS_AT_ONCE]) for p in parts] or [np.zeros(0)])


def nearest_in_tiles(query_ids, queries, ids, vectors, k):
    """Each query's ``k`` largest inner products with ``vectors``, itself left out."""
    left, right = Rounded(queries), Rounded(vectors)
    found: tuple[list, list, list] = ([], [], [])
    for q in range(0, len(query_ids), TILE_QUERIES):
        some = slice(q, q + TILE_QUERIES)
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids[some]]
        for r in range(0, len(ids), TILE_ROWS):
            rows = slice(r, r + TILE_ROWS)
            about = (left.factors[some] @ right.factors[rows].T) * np.outer(left.scale[some], right.scale[rows])
            off = np.outer(left.error[some], right.length[rows]) + np.outer(left.near_length[some], right.error[rows])
            off = off * (1 + 1e-9) + 1e-12 * np.outer(left.length[some], right.length[rows])
            about[query_ids[some, None] == ids[None, rows]] = -np.inf
            least = about - off
            kth = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] > k else np.full(len(least), -np.inf)
            kth = np.maximum(kth, [heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
            i, j = np.nonzero((about + off >= kth[:, None]) & (about > -np.inf))
            for p in range(0, len(i), PAIRS_AT_ONCE):
                a, b = i[p : p + PAIRS_AT_ONCE], j[p : p + PAIRS_AT_ONCE]
                exact = products(left.exact[some][a], right.exact[rows][b])
                for at, score, row in zip(a.tolist(), exact.tolist(), ids[rows][b].tolist(), strict=True):
                    if len(heaps[at]) < k:
                        heapq.heappush(heaps[at], (score, -row))
                    elif (score, -row) > heaps[at][0]:
                        heapq.heapreplace(heaps[at], (score, -row))
        for query, heap in zip(query_ids[some].tolist(), heaps, strict=True):
            found[0].extend([query] * len(heap))
            found[1].extend(-row for _, row in heap)
            found[2].extend(score for score, _ in heap)
    return np.array(found[0], np.int64), np.array(found[1], np.int64), np.array(found[2], np.float64)


def nearest_neighbours(vectors: DataFrame, every: int, k: int) -> DataFrame:
    """The ``k`` nearest rows of every row whose ``vec_id`` is divisible by ``every``."""
    some = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    return search(some, F.col("vec_id") % every == 0, k, nearest_in_tiles, "double")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(read(spark, tables_dir, "embeddings"), every=20, k=20)
