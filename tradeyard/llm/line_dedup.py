"""Removing lines that repeat an earlier line, exactly or within a few edits.

Lines within ``edits`` edits of each other share a piece: cut one into ``edits + 1`` segments, and at
least one of them survives in the other, moved by no more than the edits before it.  So every line is
entered under its own segments, and under those of its substrings that could be a segment of a line a
little shorter.  Lines that meet under an entry are compared with a banded edit distance that gives up
beyond the limit.  A line goes if any earlier line is that near, judged on the input and not on what is
left of it.  Everything is DataFrame expressions.

Most lines are like no other.  A few rougher entries a line tell the others first, and only the texts of those are
moved and compared.

Segments of short lines would be shared by many unlike lines.  They may differ by one edit only, and meet
under what is left of them without any one character.  Lines under 12 characters only go when equal.

Blank lines and null texts are left alone.
Rows that repeat a document id count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeyard.llm.marks import likely_rows
from tradeyard.llm.storage import read, written

EDITS = 2
#: Characters that each segment of a line must have; shorter lines are compared for one edit.
LEAST_SEGMENT = 8
#: Characters from which on a short line is compared for one edit.
LEAST_LINE = 12


def split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``number`` (from 0), ``line`` and its hash ``key`` for all lines that are not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return lines.where(F.trim("line", F.lit(" \t\r\f\v")) != "").withColumn("key", F.xxhash64("line"))


def entries(lines: DataFrame, edits: int) -> DataFrame:
    """``key`` and ``entry`` of ``lines``: hashes under which lines within ``edits`` edits of each other meet.

    ``own`` tells that the entry is one of the line's own segments.  Of two near lines, at least one meets the
    other under a segment of its own.

    For a line as long as this one or up to ``edits`` characters shorter, each segment is looked for at
    the places to which the edits before it, and after it, can have moved it.  Each place is a row of its
    own before anything is hashed: one short expression is compiled well, twelve in one row are not.
    Characters of equal width are found without reading the line up to them.
    """
    parts = edits + 1
    places = [
        F.struct(F.lit(shorter).alias("shorter"), F.lit(k).alias("k"), F.lit(move).alias("move"))
        for shorter in range(parts) for k in range(parts)
        for move in range(max(-k, shorter - (edits - k)), min(k, shorter + (edits - k)) + 1)
    ]
    wide = lines.select("key", F.encode("line", "UTF-32").alias("wide"))
    placed = wide.select("key", "wide", F.explode(F.array(*places)).alias("at"))
    other, k = (F.octet_length("wide") / 4).cast("int") - F.col("at.shorter"), F.col("at.k")
    base, longer = (other / parts).cast("int"), other % parts
    begin = base * k + F.greatest(F.lit(0), k - parts + longer)
    size = base + (longer >= parts - k).cast("int")
    segment = F.substring("wide", (begin + F.col("at.move")) * 4 + 1, size * 4)
    own = (F.col("at.shorter") == 0) & (F.col("at.move") == 0)
    return placed.select("key", F.xxhash64(other, k, segment).alias("entry"), own.alias("own"))


def shortened(lines: DataFrame) -> DataFrame:
    """``key``, ``entry`` and ``own`` (always true) of ``lines``: each line whole, and without each one of its characters."""
    at = F.explode(F.sequence(F.lit(0), F.length("line"))).alias("at")
    rest = F.concat(F.substring("line", F.lit(1), F.col("at") - 1), F.substring("line", F.col("at") + 1, F.length("line")))
    return lines.select("key", "line", at).select("key", F.xxhash64(rest).alias("entry"), F.lit(True).alias("own"))


def rough_entries(lines: DataFrame, edits: int) -> DataFrame:
    """Fewer entries than those of ``entries``, under which near lines meet too, but also lines of other lengths.

    Lengths are rounded down to three leading bits, and segments cut from the rounded length, the first ones counted from
    the start of a line and the last ones from its end.  Some segment has as many edits before it as there are segments
    before it, and no more edits after it than segments after it, so few places remain for each.  Where a line up to
    ``edits`` characters shorter is rounded to another length, the line is entered under that one too.
    """
    parts = edits + 1
    places = [(k, move) for k in range(parts) for move in range(-min(k, edits - k), min(k, edits - k) + 1)]
    under = lambda *sides: F.array(*(F.struct(F.lit(side).alias("shorter"), F.lit(k).alias("k"), F.lit(move).alias("move")) for side in sides for k, move in places))
    rounded = lambda length: length - length % F.pow(F.lit(2), F.floor(F.log2(length)) - 2).cast("int")
    wide = lines.select("key", F.encode("line", "UTF-32").alias("wide"), F.length("line").alias("length"))
    wide = wide.withColumns({"same": rounded(F.col("length")), "less": rounded(F.greatest(F.col("length") - edits, F.lit(LEAST_SEGMENT * parts)))})
    placed = wide.select("*", F.explode(F.when(F.col("same") == F.col("less"), under(False)).otherwise(under(False, True))).alias("at"))
    other, k = F.when(F.col("at.shorter"), F.col("less")).otherwise(F.col("same")), F.col("at.k")
    size = (other / parts).cast("int")
    begin = F.when(k <= edits - k, k * size).otherwise(F.col("length") - (parts - k) * size)
    segment = F.substring("wide", (begin + F.col("at.move")) * 4 + 1, size * 4)
    return placed.select("key", F.xxhash64(other, k, segment).alias("entry"), (F.col("at.move") == 0).alias("own"))


def meetings(entered: DataFrame) -> DataFrame:
    """The rows of ``entered`` whose entry belongs to different lines and is a segment of its own for one of them."""
    same = Window.partitionBy("entry")
    met = entered.select("*", F.min("key").over(same).alias("least"), F.max("key").over(same).alias("most"), F.max("own").over(same).alias("owned"))
    return met.where("owned AND least != most").select("key", "entry", "own")


def compared_lines(lines: DataFrame, edits: int) -> DataFrame:
    """``key`` and ``line``, once each, of the lines that may be near another one: short ones, and those that share a rough entry."""
    length, long = F.length("line"), LEAST_SEGMENT * (edits + 1)
    shared = written(meetings(rough_entries(lines.where(length >= long), edits)).select("key").distinct(), "line-shared")
    short = length.between(LEAST_LINE, long)
    once = likely_rows(lines.select("key", "line"), "key", shared, anyway=short).dropDuplicates(["key"]).join(shared.withColumn("shared", F.lit(True)), "key", "left")
    return written(once.where(short | F.col("shared")).select("key", "line"), "line-compared")


def near_earlier(lines: DataFrame, firsts: DataFrame, edits: int) -> DataFrame:
    """``key`` of every line for which a different, earlier line lies within ``edits`` edits, or within one
    edit if either line is short.

    ``firsts`` has the place where each line occurs first.
    """
    length, long = F.length("line"), LEAST_SEGMENT * (edits + 1)
    texts = compared_lines(lines, edits)
    # a line just long enough can be one character longer than a short one
    entered = entries(texts.where(length >= long), edits).union(shortened(texts.where(length.between(LEAST_LINE, long))))
    met = written(meetings(entered).distinct(), "line-meetings")
    rows = written(met.join(texts.join(firsts, "key"), "key"), "line-candidates")
    earlier = rows.select("entry", F.col("own").alias("theirs"), F.col("line").alias("other"), F.col("first").alias("before"))
    limit = F.when(F.least(length, F.length("other")) >= long, edits).otherwise(min(edits, 1))
    near = (F.col("own") | F.col("theirs")) & (F.col("before") < F.col("first")) & F.levenshtein("line", "other", edits).between(0, limit)
    return rows.join(earlier.withColumnRenamed("entry", "met"), (F.col("entry") == F.col("met")) & near, "left_semi").select("key").distinct()


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``doc_id``, ``n_lines`` and ``removed``, the numbers of the repeated lines, of documents with lines."""
    lines = split_lines(docs)
    places = written(lines.select("key", F.struct("doc_id", "number").alias("place")), "line-places")
    firsts = written(places.groupBy("key").agg(F.min("place").alias("first")), "line-firsts")
    near = near_earlier(lines, firsts, edits).withColumn("near", F.lit(True))
    judged = places.join(firsts.join(near, "key", "left"), "key")
    gone = (F.col("place") > F.col("first")) | F.col("near").isNotNull()
    return judged.groupBy(F.col("place.doc_id").alias("doc_id")).agg(
        F.count_distinct("place.number").alias("n_lines"), F.array_sort(F.collect_set(F.when(gone, F.col("place.number")))).alias("removed")
    )


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` without repeated lines, and without the documents that have no other lines."""
    found = repeated_lines(docs, edits).where(F.size("removed") > 0).select(F.col("doc_id").alias("id"), F.struct("n_lines", "removed").alias("found"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).join(found, "id", "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, k: ~F.array_contains("found.removed", k)), "\n")
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(kept)
    some = F.col("found").isNull() | (F.col("found.n_lines") > F.size("found.removed"))
    return rows.where(some).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of every document repeat an earlier line of any document.

    Lines of 24 characters or more repeat within two edits, those of 12 or more within one, shorter ones
    only when equal.
    """
    docs = read(spark, tables_dir, "documents")
    every = docs.select("doc_id").join(repeated_lines(docs), "doc_id", "left")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return every.select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.size(removed).alias("n_removed"), removed.alias("removed"))
