"""Joining near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets form one class and are compared once.  Their MinHash signatures are cut
into bands, and texts that agree in a band meet in a bucket.  A bucket is checked in tiles of bounded
size, each a task of its own, where the full n-gram sets give the exact similarity of every pair.  A tile
returns one row per text, not per pair: the least text it is connected with, and its number of links.
Connected texts form classes.

Null texts and texts without words are like no other.  Repeated rows are copies like any others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.llm.batches import text_slices
from tradeyard.llm.components import connected_components
from tradeyard.llm.marks import likely_rows
from tradeyard.llm.shingles import band_hashes, mixed, text_shingles, tune_bands
from tradeyard.llm.storage import read, written

SIMILARITY, RECALL, MOST_HASHES = 0.8, 0.998, 64
#: Shingles that a tile's two blocks hold together, on average.
TILE_SHINGLES = 1_000_000
#: Shingles that any text counts for besides its own, as a tile compares its texts in a square matrix.
TEXT_SHINGLES = 250


def _texts(part: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in part.column("text").cast(pa.binary()).to_pylist()]


def signatures(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """``id``, ``set1`` and ``set2`` (equal for equal n-gram sets), ``size`` and ``bands`` of each text with words."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2_000_000):
            sets = text_shingles(_texts(part))
            kept = [k for k, own in enumerate(sets) if len(own)]
            sets = [sets[k] for k in kept]
            found = band_hashes(sets, bands, rows)
            sums = np.array([(own.sum(), mixed(own).sum()) for own in sets], np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(kept, pa.int64())), pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array([len(own) for own in sets], pa.int64()), pa.array(list(found), pa.list_(pa.int64()))],
                ["id", "set1", "set2", "size", "bands"],
            )

    return texts.select("id", "text").mapInArrow(sign, "id long, set1 long, set2 long, size long, bands array<long>")


def bucket_tiles(signed: DataFrame) -> tuple[DataFrame, int]:
    """``id``, ``bands`` and ``tiles``: where each text meets others that share a band with it.

    The number with it says into how many groups of bounded size all tiles fit.

    A bucket whose texts have many n-grams is dealt into blocks, and each pair of blocks is a tile.  Of
    buckets that hold the same texts only the first counts.
    """
    every = signed.select("id", "size", F.posexplode("bands").alias("band", "bucket"))
    shared = written(every.groupBy("bucket").count().where("count > 1").select("bucket"), "near-shared")
    members = likely_rows(every, "bucket", shared)
    held = members.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.sum(F.col("size") + TEXT_SHINGLES).alias("held"), F.min("id").alias("least"), F.min("band").alias("band"), F.bit_xor(F.xxhash64("id")).alias("who")
    )
    first = held.where("texts > 1").groupBy("texts", "held", "least", "who").agg(F.min_by("bucket", "band").alias("bucket"))
    buckets = written(first.select("bucket", "held", F.ceil(F.col("held") / (TILE_SHINGLES / 2)).cast("int").alias("blocks")), "near-buckets")
    shelves = (buckets.agg(F.sum(F.col("held") * F.col("blocks"))).first()[0] or 0) // TILE_SHINGLES + 1
    own = F.pmod(F.xxhash64("id", "bucket"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = members.join(buckets, "bucket").select("id", "band", "bucket", own.alias("own"), other.alias("other"))
    tile = F.struct("bucket", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")
    tiles = written(met.groupBy("id").agg(F.collect_list(tile).alias("tiles")), "near-tiles")
    return written(tiles.join(likely_rows(signed.select("id", "bands"), "id", tiles), "id"), "near-met"), shelves


def alike(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether two sorted sets reach the given Jaccard similarity."""
    if min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared >= similarity * (len(a) + len(b) - shared)


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """A square matrix that tells which of the sets are similar; a set is not paired with itself."""
    sizes = np.array([len(own) for own in sets])
    values, of_set = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, of_set = values[order], of_set[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    # n-grams that occur in the same sets are one column with their number as its weight
    pattern = np.add.reduceat(mixed(np.arange(1, len(sets) + 1, dtype=np.uint64))[of_set], starts)
    _, column, weight = np.unique(pattern, return_inverse=True, return_counts=True)
    column = np.repeat(column, np.diff(np.append(starts, len(values))))
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, of_set = column[order], of_set[order]
    # a few rows at a time, as each step needs several matrices besides the two kept
    rows = [slice(begin, begin + 256) for begin in range(0, len(sets), 256)]
    for begin in range(0, len(weight), 2048):
        some = slice(*np.searchsorted(column, [begin, begin + 2048]))
        present = np.zeros((len(sets), min(2048, len(weight) - begin)), np.float32)
        present[of_set[some], column[some] - begin] = 1
        for part in rows:
            shared[part] += (present[part] * weight[begin : begin + 2048].astype(np.float32)) @ present.T
    like = np.empty(shared.shape, bool)
    for part in rows:
        like[part] = shared[part] >= similarity * (sizes[part, None] + sizes - shared[part]) - 1e-3
    np.fill_diagonal(like, False)
    return like


def least_connected(like: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the least row that it is connected with."""
    least = np.full(len(like), -1)
    for k in range(len(like)):
        if least[k] < 0:
            least[k], edge = k, np.array([k])
            while len(edge):
                edge = np.flatnonzero(like[edge].any(axis=0) & (least < 0))
                least[edge] = k
    return least


def links(texts: DataFrame, met: DataFrame, shelves: int, similarity: float) -> DataFrame:
    """``id``, ``root`` and ``links`` for each text and tile in which it has a similar one."""

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1_000_000):
            sets = [np.unique((own >> np.uint64(32)).astype(np.uint32)).tobytes() for own in text_shingles(_texts(part))]
            tiles = part.column("tiles")
            row = np.repeat(np.arange(len(part)), tiles.value_lengths().to_numpy())
            flat = tiles.flatten()
            names = ["bucket", "band", "low", "high", "own"]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), part.column("bands").take(pa.array(row)), *(flat.field(k) for k in range(5)), pa.array([sets[k] for k in row], pa.binary())], ["id", "bands", *names, "ngrams"]
            )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("bucket", "low", "high", "id")]).combine_chunks()
        ids, own, bands = (table.column(name).to_numpy() for name in ("id", "own", "band"))
        signs = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        sets = [np.frombuffer(x, np.uint32) for x in table.column("ngrams").to_pylist()]
        key = np.column_stack([table.column(name).to_numpy() for name in ("bucket", "low", "high")])
        edges = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1), [True]])).tolist()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if end - begin == 1 or end - begin == 2 and not alike(sets[begin], sets[begin + 1], similarity):
                continue
            some = slice(begin, end)
            like = similar_pairs(sets[some], similarity) if end - begin > 2 else ~np.eye(2, dtype=bool)
            if key[begin, 1] != key[begin, 2]:
                like &= own[some, None] != own[some]  # pairs within a block belong to its own tile
            counted = like.copy()
            for band in range(bands[begin]):
                counted &= signs[some, None, band] != signs[some, band]  # pairs that met in an earlier band count there
            linked = like.any(axis=1)
            if linked.any():
                found.append((ids[some][linked], ids[some][least_connected(like)][linked], counted.sum(axis=1)[linked]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("id", "root", "links"), columns, strict=True)))

    rows = likely_rows(texts.select("id", "text"), "id", met).join(met, "id")
    spread = rows.mapInArrow(expand, "id long, bands array<long>, bucket long, band int, low int, high int, own int, ngrams binary")
    # small tiles share a task call; their number follows what all tiles hold
    return spread.groupBy(F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(shelves)).alias("shelf")).applyInArrow(compare, "id long, root long, links long")


def near_classes(texts: DataFrame, similarity: float = SIMILARITY, most_hashes: int = MOST_HASHES) -> DataFrame:
    """``id``, ``class_id``, ``links`` and ``copies`` for each row of ``texts`` (``id``, ``text``).

    ``class_id`` is the least id of the class, ``links`` counts the different n-gram sets that are similar
    to the text's own, and ``copies`` the rows that share its own, itself included.  Fewer hashes cost less and compare more unlike texts.
    """
    bands, rows = tune_bands(similarity, RECALL, most_hashes)
    signed = written(signatures(texts, bands, rows), "near-signatures")
    classes = written(signed.groupBy("set1", "set2").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("size").alias("size"), F.any_value("bands").alias("bands")), "near-sets")
    found = written(links(texts, *bucket_tiles(classes.select(F.col("first").alias("id"), "size", "bands")), similarity), "near-links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left")
    of_set = classes.select("set1", "set2", "first", "copies").join(counted.withColumnRenamed("id", "first"), "first", "left")
    of_row = signed.select("id", "set1", "set2").join(of_set, ["set1", "set2"])
    known = of_row.select("id", F.coalesce("root", "first").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copies").distinct()
    return texts.select("id").join(known, "id", "left").select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("copies", F.lit(1)).alias("copies"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to: five-word n-grams, similarity 0.8 or more."""
    docs = read(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_classes(docs).withColumnRenamed("id", "doc_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is the least of their class of near duplicates."""
    firsts = near_classes(docs.select(F.col("doc_id").alias("id"), "text")).where("id = class_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(firsts, "doc_id", "left_semi")
