"""Near-duplicate vectors by search in a robust-pruned graph.

Vectors are dealt to the shards of their nearest centres, so shards overlap.  In each shard a list of neighbours
is made for every vector and pruned: a neighbour goes if a nearer one leads towards it.  The lists that a vector
gets in several shards are united to one flat graph.  Each vector then searches the region around its shard.
The search starts at the medoids and at the vector's own place, walks greedily to nearer vectors, and from every
vector in range on to the neighbours, until no new one is in range.  Only similarities computed in double precision
make a link.  A sample of vectors is compared with all others, and if too many of their links are missing,
everything is done again with more overlap.

Equal vectors are one point with a number of copies.  Large shards and regions are split evenly into cells, and
a vector searches every cell of its region, so no task grows with the table or with a group of near copies.
Within one large group of near copies, the number of comparisons does grow with the square of its size.

Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing, and so do vectors
of different length.  Rows without an id are left out, and rows that repeat an id count once, with the vector
that comes first in order.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.llm.components import connected_components
from tradeyard.llm.storage import read, written
from tradeyard.llm.vector_tiles import usable

#: Vectors that a shard, a region and a group of searches should hold.
SHARD_ROWS, REGION_ROWS, SEARCHES = 1024, 8192, 8192
#: Most centres, and most numbers in the sample of vectors that they are fitted to.
CENTRES, SAMPLE_NUMBERS = 1024, 1 << 22
#: Neighbours kept in a list, and how much nearer a kept neighbour must be to replace another.
DEGREE, ALPHA = 24, 1.2
#: Nearest vectors, and others by chance, that a list of neighbours is chosen from.
NEAREST, BY_CHANCE = 96, 32
#: Expansions without a nearer vector that end the greedy walk, and searches that a task runs side by side.
PATIENCE, TOGETHER = 8, 256
#: Vectors whose links are counted in full, and the share of these links that must have been found.
AUDITED, RECALL = 256, 0.99


def matrix_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres_of(sample: np.ndarray, count: int) -> np.ndarray:
    """Cluster centres of a sample, none within 37 degrees of another: a dense group must not be cut up."""
    centres = sample[:count]
    for _ in range(5):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    kept = np.zeros(len(centres), bool)
    for k, centre in enumerate(centres):
        kept[k] = not (centres[kept] @ centre > 0.8).any()
    return centres[kept]


def pruned_neighbours(vectors: np.ndarray) -> list[np.ndarray]:
    """For each vector its nearest others, without those that a nearer one leads to, and some that chose it.

    They are chosen from the nearest ones and from some that chance gives, which lead on to other places.  Of the
    vectors that chose one as a neighbour, those that fewest others chose are added, so that all can be reached.
    """
    count, rows = len(vectors), np.arange(len(vectors))
    near = vectors @ vectors.T
    np.fill_diagonal(near, -np.inf)
    pool = np.argpartition(-near, NEAREST - 1, axis=1)[:, :NEAREST] if count > NEAREST else np.tile(rows, (count, 1))
    chance = np.random.default_rng(count).integers(0, count, (count, BY_CHANCE))
    pool = np.concatenate([pool, chance], axis=1)
    own = np.take_along_axis(near, pool, axis=1)
    order = np.argsort(-own, axis=1, kind="stable")
    pool, own = np.take_along_axis(pool, order, axis=1), np.take_along_axis(own, order, axis=1)
    far, left, pairs = np.maximum(2 - 2 * own, 0), own > -np.inf, []
    np.fill_diagonal(near, 1.0)
    for _ in range(min(DEGREE, count - 1)):
        some = np.flatnonzero(left.any(axis=1))
        at = left[some].argmax(axis=1)
        best = pool[some, at]
        pairs.append(np.stack([some, best]))
        left[some] &= ALPHA**2 * np.maximum(2 - 2 * near[best[:, None], pool[some]], 0) > far[some]
        left[some, at] = False
    source, target = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    chosen = np.bincount(target, minlength=count)
    order = np.lexsort((chosen[source], target))
    back, to = source[order], target[order]
    early = np.arange(len(to)) - np.searchsorted(to, to) < DEGREE
    ends, starts = np.concatenate([target, back[early]]), np.concatenate([source, to[early]])
    order = np.argsort(starts, kind="stable")
    return np.split(ends[order], np.searchsorted(starts[order], rows[1:]))


def in_range(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, lists: np.ndarray, medoids: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector that it finds at a similarity of ``least``, itself included.

    ``own`` is each query's place among the vectors, or -1.  ``lists`` has each vector's neighbours, filled up with -1.
    """
    met, gone_on = np.zeros((2, len(queries), len(vectors)), bool)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def meet(who: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs that are new, each once, and their similarities."""
        new = where >= 0
        who, where = who[new], where[new]
        new = ~met[who, where]
        who, where = np.divmod(np.unique(who[new] * len(vectors) + where[new]), len(vectors))
        met[who, where] = True
        near = np.einsum("ij,ij->i", queries[who], vectors[where])
        found.append((who[near >= least], where[near >= least]))
        return who, where, near

    everyone = np.arange(len(queries))
    ahead, nearness = np.zeros((len(queries), PATIENCE), int), np.full((len(queries), PATIENCE), -np.inf)

    def look_ahead(who: np.ndarray, where: np.ndarray, near: np.ndarray) -> None:
        """Keeps each query's nearest vectors whose neighbours have not been met."""
        who, where, near = np.concatenate([np.repeat(everyone, PATIENCE), who]), np.concatenate([ahead.ravel(), where]), np.concatenate([nearness.ravel(), near])
        order = np.lexsort((-near, who))
        who, where, near = who[order], where[order], near[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        some = place < PATIENCE
        ahead[who[some], place[some]], nearness[who[some], place[some]] = where[some], near[some]

    look_ahead(*meet(np.concatenate([everyone, np.repeat(everyone, len(medoids))]), np.concatenate([own, np.tile(medoids, len(queries))])))
    best, tired = nearness[:, 0].copy(), np.zeros(len(queries), int)
    while len(walking := np.flatnonzero((tired < PATIENCE) & (nearness[:, 0] > -np.inf))):
        where = ahead[walking, 0]
        gone_on[walking, where], nearness[walking, 0] = True, -np.inf
        look_ahead(*meet(np.repeat(walking, lists.shape[1]), lists[where].ravel()))
        now = nearness[walking, 0]
        tired[walking] = np.where(now > best[walking], 0, tired[walking] + 1)
        best[walking] = np.maximum(now, best[walking])
    done = 0
    while done < len(found):
        who, where = found[done]
        new = ~gone_on[who, where]
        who, where = who[new], where[new]
        for begin in range(0, len(who), 20_000):
            some = slice(begin, begin + 20_000)
            meet(np.repeat(who[some], lists.shape[1]), lists[where[some]].ravel())
        done += 1
    who, where = (np.concatenate(side) for side in zip(*found, strict=True))
    return who, where


def spanning_links(who: np.ndarray, where: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect all that the pairs of a query and a vector connect: everyone to the least id of its component."""
    asking, who = np.unique(who, return_inverse=True)
    columns, where = np.unique(where, return_inverse=True)
    of_query, label, before = queries[asking], ids[columns], None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(of_query, who, label[where])
        np.minimum.at(label, where, of_query[who])
    return np.concatenate([queries[asking], ids[columns]]), np.concatenate([of_query, label])


def dealt_to_shards(points: DataFrame, overlap: int) -> tuple[DataFrame, int]:
    """Each point once for each of its ``overlap`` nearest centres: ``shard``, its ``region``, and whether it is ``home``.

    Also the number of centres.  They are fitted to a sample of the points, of which 16 are taken for each centre.
    """
    count, dims = points.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    wanted = min(CENTRES, max(1, ceil(count / SHARD_ROWS)))
    by_chance = points.where(F.size("vector") == dims).orderBy(F.xxhash64("id"), "id").limit(min(16 * wanted, max(1, SAMPLE_NUMBERS // dims)))
    sample = by_chance.select("vector").toArrow().column("vector")
    centres = centres_of(matrix_of(sample), wanted) if count else np.zeros((1, dims))
    regions = centres[: max(1, ceil(len(centres) * SHARD_ROWS / REGION_ROWS))]
    region_of = np.argmax(centres @ regions.T, axis=1)
    overlap = min(overlap, len(centres))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.asarray(batch.column("vector").value_lengths()) == dims
            shards = np.zeros((len(batch), overlap), np.int64)  # vectors of another length are few, or a table of their own
            if fits.any():
                nearness = matrix_of(batch.filter(pa.array(fits)).column("vector")) @ centres.T
                shards[fits] = np.argsort(-nearness, axis=1, kind="stable")[:, :overlap]
            for place in range(overlap):
                some = np.arange(len(batch)) if place == 0 else np.flatnonzero(fits)
                own = shards[some, place]
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(some)).columns, pa.array(own), pa.array(region_of[own]), pa.array([place == 0] * len(some))], names=[*batch.schema.names, "shard", "region", "home"])

    schema = f"id long, copies long, vector {points.schema['vector'].dataType.simpleString()}, shard long, region long, home boolean"
    return points.select("id", "copies", "vector").mapInArrow(deal, schema), len(centres)


def cells_for(rows: int, size: int) -> int:
    """A power of two, so that the cells of a shard lie within those of its region."""
    return 1 << max(0, ceil(rows / size) - 1).bit_length()


def search_graph(points: DataFrame, least: float, overlap: int) -> tuple[DataFrame, bool]:
    """``id``, ``found`` and ``linked``: parts of each point's number of links, and links that span the components.

    Also whether every shard already holds every point, so that more overlap would change nothing.
    """
    dealt, shards = dealt_to_shards(points, overlap)
    dealt = written(dealt, "shards")
    # one row for each centre, 1,024 at most
    sizes = dealt.groupBy("region", "shard").agg(F.count("*").alias("rows"), F.count_if("home").alias("searches")).collect()
    regions: dict[int, list[int]] = {}
    for row in sizes:
        region = regions.setdefault(row.region, [0, 0])
        region[0], region[1] = region[0] + row.rows, region[1] + row.searches
    plan = [(row.shard, max(cells_for(row.rows, 2 * SHARD_ROWS), cells_for(regions[row.region][0], 2 * REGION_ROWS)),
             cells_for(regions[row.region][0], 2 * REGION_ROWS), cells_for(regions[row.region][1], 2 * SEARCHES)) for row in sizes]
    plan = dealt.sparkSession.createDataFrame(plan, "shard long, shard_cells long, cells long, chunks long")
    part, dims = F.xxhash64("id"), F.size("vector").alias("dims")
    placed = dealt.join(F.broadcast(plan), "shard")

    def build(table: pa.Table) -> pa.Table:
        ids, vectors = table.column("id").to_numpy(), matrix_of(table.column("vector"))
        medoid = np.zeros(len(ids), bool)
        medoid[np.argmax(vectors @ vectors.sum(axis=0))] = True
        return pa.table({"id": ids, "near": pa.array([ids[own] for own in pruned_neighbours(vectors)], pa.list_(pa.int64())), "medoid": medoid})

    built = placed.select("id", "vector", "shard", F.pmod(part, "shard_cells").alias("cell"), dims).groupBy("shard", "cell", "dims").applyInArrow(build, "id long, near array<long>, medoid boolean")
    graph = written(built.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"), F.bool_or("medoid").alias("medoid")), "graph")

    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    nodes = placed.select("region", "id", "copies", "vector", "cells", "chunks").dropDuplicates(["region", "id"]).join(graph, "id")
    nodes = nodes.withColumn("cell", F.pmod(part, "cells")).withColumn("chunk", each("chunks")).withColumn("asks", F.lit(False))
    asking = placed.where("home").withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(1)), "chunks")).withColumn("cell", each("cells"))
    asking = asking.select("region", "id", "copies", "vector", "cell", "chunk", F.lit(True).alias("asks"), F.lit(None).cast("array<long>").alias("near"), F.lit(False).alias("medoid"))
    tiles = nodes.select("region", "id", "copies", "vector", "cell", "chunk", "asks", "near", "medoid").unionByName(asking).withColumn("dims", dims)

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        own, others = table.filter(pa.array(asks)), table.filter(pa.array(~asks)).sort_by("id")
        ids, queries = others.column("id").to_numpy(), own.column("id").to_numpy()
        out: list[tuple] = []
        if len(ids) and len(queries):
            vectors, asked, copies = matrix_of(others.column("vector")), matrix_of(own.column("vector")), others.column("copies").to_numpy()
            near = others.column("near").combine_chunks()
            place = np.minimum(np.searchsorted(ids, near.flatten().to_numpy()), len(ids) - 1)
            place[ids[place] != near.flatten().to_numpy()] = -1  # neighbours outside of this cell
            sizes = np.asarray(near.value_lengths())
            lists = np.full((len(ids), max(1, sizes.max())), -1)
            lists[np.arange(lists.shape[1]) < sizes[:, None]] = place
            medoids = np.flatnonzero(others.column("medoid").to_numpy())
            for begin in range(0, len(queries), TOGETHER):
                some = slice(begin, begin + TOGETHER)
                at = np.minimum(np.searchsorted(ids, queries[some]), len(ids) - 1)
                at[ids[at] != queries[some]] = -1
                who, where = in_range(asked[some], at, vectors, lists, medoids, least)
                others_only = at[who] != where
                who, where = who[others_only], where[others_only]
                counts = np.zeros(len(at), np.int64)
                np.add.at(counts, who, copies[where])
                out.append((queries[some], counts, queries[some]))
                linked = spanning_links(who, where, queries[some], ids)
                out.append((linked[0], np.zeros(len(linked[0]), np.int64), linked[1]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("id", "found", "linked"), columns, strict=True)))

    found = tiles.groupBy("region", "cell", "chunk", "dims").applyInArrow(search, "id long, found long, linked long")
    return written(found, "graph-links"), overlap >= shards


def share_found(points: DataFrame, links: DataFrame, least: float) -> float:
    """How many of the links of 256 vectors, compared with all others, the search has found."""
    sample = points.orderBy(F.xxhash64("id", F.lit(2)), "id").limit(AUDITED).select("id", "vector").toArrow()
    groups = {int(dims): sample.filter(pa.array(np.asarray(sample.column("vector").combine_chunks().value_lengths()) == dims))
              for dims in np.unique(np.asarray(sample.column("vector").combine_chunks().value_lengths()))}
    asked = {dims: (rows.column("id").to_numpy(), matrix_of(rows.column("vector"))) for dims, rows in groups.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            lengths = np.asarray(batch.column("vector").value_lengths())
            for dims, (ids, vectors) in asked.items():
                own = batch.filter(pa.array(lengths == dims))
                if len(own):
                    near = matrix_of(own.column("vector")) @ vectors.T >= least
                    near &= own.column("id").to_numpy()[:, None] != ids
                    for k, n in zip(ids.tolist(), (own.column("copies").to_numpy() @ near).tolist(), strict=True):
                        total[k] = total.get(k, 0) + n
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], names=["id", "true"])

    true = points.select("id", "copies", "vector").mapInArrow(count, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    found = links.groupBy("id").agg(F.sum("found").alias("found"))
    all_links, missing = true.join(found, "id", "left").agg(F.sum("true"), F.sum(F.greatest(F.col("true") - F.coalesce("found", F.lit(0)), F.lit(0)))).first()
    return 1 - missing / all_links if all_links else 1.0


def near_duplicates(vectors: DataFrame, least: float) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other vectors found with a cosine of ``least`` or more.  ``component_id`` is the smallest id
    that a chain of links leads to; the vector of that id is ``kept``.
    """
    rows = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    some = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = written(rows.select("vec_id", F.when(some, F.col("embedding")).alias("vector")), "vectors")
    points = written(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "points")
    overlap = 2
    links, complete = search_graph(points, least, overlap)
    while not complete and share_found(points, links, least) < RECALL:
        overlap *= 2
        links, complete = search_graph(points, least, overlap)

    roots = connected_components(links.where("id <> linked").select(F.col("id").alias("a"), F.col("linked").alias("b")))
    counts = links.groupBy("id").agg(F.sum("found").alias("found"))
    of_point = points.join(counts, "id", "left").join(roots, "id", "left").select(
        "vector", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    return rows.join(of_point, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings whose cosine is 0.95 or more, and which of each group to keep."""
    return near_duplicates(read(spark, tables_dir, "embeddings"), least=0.95)
