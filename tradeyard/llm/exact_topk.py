"""Exact top-k search over whole-number vectors, pruned a block at a time.

Rows are kept in blocks of consecutive ids with the largest and smallest value of every component, as
an inverted index keeps the maximum of every term.  The sum over a query's components of the value that
suits it best bounds every score of a block.  Each query visits blocks by falling bound, scores all rows
of a block at once, and stops when the next bound is below its k-th best score.

Tiles whose scores could pass the whole numbers of double precision are scored in integers instead.  A
score beyond the range of a long becomes the nearest long.

Null and empty vectors and those with null or non-finite components take no part.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.llm.storage import read
from tradeyard.llm.vector_tiles import search, usable

BLOCK_ROWS = 256
#: Whole numbers up to here are exact in double precision, and so are sums of products below it.
EXACT = 2.0**53
#: Sums of products below it are safe in 64-bit integers.
LONG = 2.0**62
#: Queries that are scored in integers at once.
INTEGER_QUERIES = 256


def top_by_integers(query_ids, queries, ids, vectors, k):
    """``top_by_blocks`` for components of any size, without pruning."""
    reach, peak = np.abs(queries).sum(axis=1), np.abs(vectors).max(axis=1)
    short = [np.clip(side, -LONG, LONG).astype(np.int64) for side in (queries, vectors)]
    ends, found = np.iinfo(np.int64), []
    for begin in range(0, len(query_ids), INTEGER_QUERIES):
        some = slice(begin, begin + INTEGER_QUERIES)
        scores, own = short[0][some] @ short[1].T, query_ids[some, None] == ids
        for q, v in np.argwhere((reach[some, None] * peak >= LONG) & ~own).tolist():
            score = sum(int(a) * int(b) for a, b in zip(queries[begin + q].tolist(), vectors[v].tolist(), strict=True))
            scores[q, v] = min(max(score, ends.min), ends.max)
        best = np.lexsort((np.broadcast_to(ids, scores.shape), ~scores, own), axis=1)[:, :k]
        kept = ~np.take_along_axis(own, best, 1)
        found.append((np.repeat(query_ids[some], kept.sum(axis=1)), ids[best][kept], np.take_along_axis(scores, best, 1)[kept]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def top_by_blocks(query_ids, queries, ids, vectors, k):
    """Each query's ``k`` highest inner products with ``vectors``, itself left out."""
    if np.abs(queries).sum(axis=1).max() * np.abs(vectors).max() >= EXACT:
        return top_by_integers(query_ids, queries, ids, vectors, k)
    starts = np.arange(0, len(ids), BLOCK_ROWS)  # ids come in rising order
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(query_ids), k), -np.inf)
    rows = np.full((len(query_ids), k), np.iinfo(np.int64).max)
    for turn in range(len(starts)):
        block = order[:, turn]
        active = bounds[np.arange(len(block)), block] >= scores[:, -1]
        if not active.any():
            break
        for b in np.unique(block[active]):
            some = np.flatnonzero(active & (block == b))
            own = slice(starts[b], starts[b] + BLOCK_ROWS)
            new = queries[some] @ vectors[own].T
            new[query_ids[some, None] == ids[None, own]] = -np.inf
            both = np.hstack([scores[some], new])
            of = np.hstack([rows[some], np.broadcast_to(ids[own], new.shape)])
            best = np.lexsort((of, -both), axis=1)[:, :k]
            scores[some], rows[some] = np.take_along_axis(both, best, 1), np.take_along_axis(of, best, 1)
    found = scores > -np.inf
    return np.repeat(query_ids, found.sum(axis=1)), rows[found], scores[found].astype(np.int64)


def whole_number_search(vectors: DataFrame, every: int, k: int, scale: int) -> DataFrame:
    """The ``k`` best rows for every row whose ``vec_id`` is divisible by ``every``, each component
    ``x`` taken as ``floor(scale * x)``."""
    some = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x))  # larger ones are whole
    return search(some.select("vec_id", whole.alias("embedding")), F.col("vec_id") % every == 0, k, top_by_blocks, "long")


def top_scored_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest scores of every hundredth embedding, with components in units of 1/1024."""
    return whole_number_search(read(spark, tables_dir, "embeddings"), every=100, k=10, scale=1024)
