"""Mixing sources to target weights with nested hash thresholds.

A mix gives every source a number of words to contribute.  Which documents contribute is decided by a
hash of their id: a source takes one more copy of every document whose hash lies below the source's
threshold.  The threshold is found without sorting documents.  Words are summed by source and hash
bucket, a running sum shows in which bucket the budget runs out, and only that bucket is summed again by
finer buckets.  Everything is DataFrame expressions.

Null texts have no words, a null source is a source of its own, and repeated rows share one hash and so
one decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeyard.llm.storage import read, written

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the document hash that one level of histograms resolves, and the number of levels.
BUCKET_BITS, LEVELS = 16, 3


def word_count(text: Column) -> Column:
    """Words of a text, which are runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key that is never null, so that documents without a source can be joined like the others."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def hash_bucket(level: int) -> Column:
    """The leading bits of the document's hash that level 0, 1, ... of the histograms resolves."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BUCKET_BITS * (level + 1))


def document_sizes(docs: DataFrame) -> DataFrame:
    """The narrow table that thresholds are computed from: ``doc_id``, ``source``, ``size``."""
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """One row per source: ``key``, ``source_size`` and ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn.  They divide ``share`` times
    all words by weight.  A source stops at ``repeats`` times its own words, and the others divide what
    it leaves.  That ends with ``target = min(limit, level * weight)`` for one level common to all,
    which running sums over the sources, in the order in which they reach their limit, give directly.
    """
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    by_limit = every.orderBy("full_at", F.col("source").asc_nulls_last())
    upto = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    spent = F.sum("limit").over(upto) - F.col("limit")
    open_weight = F.sum("weight").over(every) - F.sum("weight").over(upto) + F.col("weight")
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("order", F.row_number().over(by_limit))
        .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(share)) - spent) / open_weight)
        # the first source that the level does not fill fixes the level for all that follow
        .withColumn("open", F.when(F.col("level") < F.col("full_at"), F.struct("order", "level")))
        .withColumn("target", F.least("limit", F.min("open").over(every)["level"] * F.col("weight")))
        .select(source_key(F.col("source")).alias("key"), "source_size", "target")
    )


def source_thresholds(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """One row per source: its target, and how many copies of which documents reach it.

    ``copies`` is taken of every document, one more of those whose finest hash bucket is below ``edge``,
    and the share ``part`` of those in the bucket ``edge`` itself, normally a single document.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(sizes, weights, share, repeats).withColumn("copies", whole.cast("long"))
    plan = written(plan.withColumn("left", F.col("target") - F.col("copies") * F.col("source_size")), "mix-targets")
    keyed = sizes.where("size > 0").select(source_key(F.col("source")).alias("key"), "doc_id", "size")
    running = Window.partitionBy("key").orderBy("bucket")
    edges = plan.select("key", "left")
    for level in range(LEVELS):
        rows = keyed.withColumn("bucket", hash_bucket(level))
        if level:
            inside = edges.select("key", F.col("bucket").alias("wider"))
            rows = rows.withColumn("wider", hash_bucket(level - 1)).join(inside, ["key", "wider"])
        edges = written(
            rows.groupBy("key", "bucket")
            .agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(running) - F.col("words"))
            .join(edges.select("key", "left"), "key")
            .where("before <= left AND left < before + words")
            .select("key", "bucket", (F.col("left") - F.col("before")).alias("left"), "words"),
            f"mix-edges-{level}",
        )
    edge = edges.select("key", F.col("bucket").alias("edge"), (F.col("left") / F.col("words")).alias("part"))
    return written(plan.drop("left").join(edge, "key", "left"), "mix-thresholds")


def take_words(sizes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``sizes`` with ``source_size``, ``target`` and ``taken``, the words that the mix takes."""
    last = hash_bucket(LEVELS - 1)
    more = F.when(last < F.col("edge"), F.col("size")).when(last == F.col("edge"), F.round(F.col("size") * F.col("part")))
    return (
        sizes.withColumn("key", source_key(F.col("source")))
        .join(thresholds, "key", "left")
        .withColumn("taken", (F.col("copies") * F.col("size") + F.coalesce(more, F.lit(0))).cast("long"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def thin_sources(docs: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """The rows of ``docs`` that a mix without repeats keeps, each whole and with all its columns."""
    limits = source_thresholds(document_sizes(docs), weights, share, repeats=1.0)
    last = hash_bucket(LEVELS - 1)
    keep = (F.col("copies") > 0) | (last < F.col("edge")) | ((last == F.col("edge")) & (F.col("part") >= 0.5))
    return (
        docs.select(F.struct("*").alias("row"), "doc_id", source_key(F.col("source")).alias("key"))
        .join(limits, "key", "left")
        .where(F.coalesce(keep, F.lit(False)))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when sources weighted 3, 1, 2 in turn share 150% of all words,
    none of them repeated more than twice."""
    sizes = document_sizes(read(spark, tables_dir, "documents"))
    return take_words(sizes, source_thresholds(sizes, weights=(3, 1, 2), share=1.5, repeats=2.0))
