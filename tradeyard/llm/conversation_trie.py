"""The trie of conversation beginnings: what conversations share, and what sharing it would save.

A node stands for all conversations that begin with the same turns.  Sequences are cut again and again at half
their height, in the manner of a van Emde Boas layout.  An upper half passes the name of its cut prefix to the
lower half.  A lower half passes its totals up.  Both halves of every piece are worked on in the same job, so the
number of steps grows with the logarithm of the longest conversation, and no step needs a whole conversation
in one place.  Pieces of up to 64 turns are not cut further.

Rows without a ``conv_id`` are left out.  A missing role or text counts as empty.  Turns are ordered by ``turn``,
those without one first, and equal ones by role and text; repeated rows are turns of their own.  Other columns
are ignored.  Without conversations there are no nodes, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeyard.llm.storage import written

#: Turns of a piece that is not cut further.
PIECE = 64
NODE = ("depth", "name_a", "name_b")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` from 1, ``length`` of the conversation, two hashes of each turn and its ``size``.

    All turns are sorted together.  A conversation is then a run of consecutive rows in one partition or
    several, and a turn's depth is its distance from the start of its run plus the runs before.
    """
    filled = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    turns = written(filled.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.monotonically_increasing_id().alias("place"), F.xxhash64("role", "text").alias("a"),
        F.xxhash64(F.lit(1), "text", "role").alias("b"), F.octet_length("text").cast("long").alias("size")), "turns")
    partition = F.shiftright("place", 33).alias("partition")
    runs = turns.groupBy("conv_id", partition).agg(F.min("place").alias("start"), F.count("*").alias("turns"))
    whole = Window.partitionBy("conv_id")
    before = F.sum("turns").over(whole.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("conv_id", "partition", (F.coalesce(before, F.lit(0)) - F.col("start") + 1).alias("shift"),
                       F.sum("turns").over(whole).alias("length"))
    return turns.withColumn("partition", partition).join(runs, ["conv_id", "partition"]).select(
        "conv_id", (F.col("place") + F.col("shift")).alias("depth"), "length", "a", "b", "size")


def passed_on(pieces: DataFrame, height: int, values: list[str], total: Callable[[str], Column],
              add: Callable[[Column, Column], Column], downwards: bool) -> DataFrame:
    """For every piece of a sequence, the total of ``values`` over all pieces above it, or all below it.

    The sequences, ``height`` pieces high, are cut in the middle.  The same is done to upper and lower halves at
    once; what is then missing is the total of one half, passed to every piece of the other.
    """
    if height <= 1:
        return pieces.select("conv_id", "piece", *[F.lit(0).cast("long").alias(v) for v in values])
    half = height // 2
    gives = (F.col("piece") % height < half) == F.lit(downwards)
    pair = (F.col("piece") - F.col("piece") % height).alias("pair")
    given = pieces.where(gives).groupBy("conv_id", pair).agg(*[total(v).alias(f"given_{v}") for v in values])
    inner = passed_on(pieces, half, values, total, add, downwards).withColumn("pair", pair)
    return inner.join(given, ["conv_id", "pair"], "left").select("conv_id", "piece", *[
        F.when(gives | F.col(f"given_{v}").isNull(), F.col(v)).otherwise(add(F.col(v), F.col(f"given_{v}"))).alias(v) for v in values])


def running(rows: DataFrame, height: int, values: list[str], total: Callable[[str], Column],
            add: Callable[[Column, Column], Column], downwards: bool) -> DataFrame:
    """Replaces ``values`` by their running totals along each conversation, from its start or from its end."""
    rows = rows.withColumn("piece", F.floor(F.col("depth") / PIECE))
    order = F.asc("depth") if downwards else F.desc("depth")
    near = Window.partitionBy("conv_id", "piece").orderBy(order)
    inside = rows.select(*[c for c in rows.columns if c not in values], *[total(v).over(near).alias(v) for v in values])
    if height <= 1:
        return inside.drop("piece")
    pieces = written(rows.groupBy("conv_id", "piece").agg(*[total(v).alias(v) for v in values]), "pieces")
    rest = passed_on(pieces, height, values, total, add, downwards).withColumnsRenamed({v: f"rest_{v}" for v in values})
    return inside.join(rest, ["conv_id", "piece"]).withColumns({v: add(F.col(v), F.col(f"rest_{v}")) for v in values}).drop(
        "piece", *[f"rest_{v}" for v in values])


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each node's conversations that end there, separated by commas.

    Ids are joined in blocks of at most 4,096.  One task reads a node's blocks in order, a batch at a time, so a
    node where a third of all conversations end needs no more memory than another.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", 12).alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done: list[tuple] = []
        for batch in batches:
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=[*NODE, "digest"])
                done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], names=[*NODE, "digest"])

    dealt = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
    return dealt.mapInArrow(digest, "depth long, name_a long, name_b long, digest string")


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one at ``depth`` 0.

    ``conversations`` has ``conv_id, turn, role, text``.  ``members`` may add conversations without turns by their
    ``conv_id``.  A node is named by its ``depth`` and ``conv_id``, the smallest of its ``n_convs`` conversations;
    ``parent_conv_id`` is that of its parent.  ``n_leaves`` and ``saved_tokens`` are totals of its subtree: nodes without
    children, and bytes of repeated last turns.  ``ends_sha256`` is a digest of the conversations that end there.
    """
    turns = written(ordered_turns(conversations), "ordered-turns")
    starts = turns.where("depth = 1").select("conv_id", "length")
    if members is not None:
        none = members.select("conv_id").where("conv_id IS NOT NULL").distinct().join(starts, "conv_id", "left_anti")
        starts = starts.unionByName(none.withColumn("length", F.lit(0).cast("long")))
    deepest = turns.agg(F.max("depth")).first()[0] or 0
    height = 1 << (deepest // PIECE).bit_length()

    # a prefix is named by all its turns, each hashed with its depth; the root has the name 0
    hashed = turns.withColumns({"step_a": F.xxhash64("depth", "a", "b"), "step_b": F.xxhash64("b", "depth", "a")}).drop("a", "b")
    hashed = hashed.withColumns({"name_a": F.col("step_a"), "name_b": F.col("step_b")})
    named = running(hashed, height, ["name_a", "name_b"], F.bit_xor, lambda x, y: x.bitwiseXOR(y), downwards=True)
    zero = F.lit(0).cast("long")
    named = written(named.unionByName(starts.withColumns({c: zero for c in ("depth", "size", "step_a", "step_b", "name_a", "name_b")})), "named-turns")

    nodes = written(named.groupBy(*NODE).agg(
        F.min("conv_id").alias("first_conv"), F.count("*").alias("n_convs"), (F.max("length") == F.col("depth")).alias("leaf"),
        F.any_value("step_a").alias("step_a"), F.any_value("step_b").alias("step_b")), "trie-nodes")

    # Each node is counted once, in the conversation it is named after.  Such a conversation names all nodes from
    # some depth on, so the number of those below a node says whether it names the next one as well.
    own = F.col("first_conv") == F.col("conv_id")
    counted = named.drop("step_a", "step_b").join(nodes.drop("step_a", "step_b"), list(NODE)).select(
        "conv_id", "length", *NODE, own.cast("long").alias("own"), own.cast("long").alias("owned"),
        F.when(own, (F.col("n_convs") - 1) * F.col("size")).otherwise(0).alias("saved"),
        (own & F.col("leaf")).cast("long").alias("leaves"))
    summed = running(counted, height, ["owned", "saved", "leaves"], F.sum, lambda x, y: x + y, downwards=False)
    below = F.col("owned") - F.col("own")
    totals = summed.groupBy(*NODE).agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"),
        F.count_if((F.col("length") > F.col("depth")) & (below == F.col("length") - F.col("depth"))).alias("n_children"))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name_a").alias("parent_a"), F.col("name_b").alias("parent_b"),
                           F.col("first_conv").alias("parent_conv_id"))
    up = {"parent_a": F.col("name_a").bitwiseXOR(F.col("step_a")), "parent_b": F.col("name_b").bitwiseXOR(F.col("step_b"))}
    ends = digests_of_ends(named.where("depth = length"))
    return (nodes.withColumns(up).join(parents, ["depth", "parent_a", "parent_b"], "left").join(totals, list(NODE)).join(ends, list(NODE), "left")
            .select(F.col("first_conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
