"""Ranked search for texts by their words, with documents kept in order of length as vectors.

A document is the vector of its terms' impacts, a question that of its terms' weights, and the score is their
inner product in whole numbers.  Only terms of the questions matter, so vectors hold no others.

Documents are stored by falling vector length and read in buckets.  A bucket can't reach a question's k-th best
score if the length of its longest vector times that of the question is below it.  In the remaining buckets, the
question's heaviest terms are summed up exactly, and the lengths of what is left of both vectors bound the
rest.  Survivors are scored in whole numbers.  The longest documents are searched first; the k-th best scores
among them are what all tasks begin with for the others.

Terms are runs of letters and digits, with every character beyond ASCII as one; only A to Z are lower-cased.  A null
or empty text has no term and is not counted as a document.  Documents without an id are counted, but not
returned.  Rows that repeat a document's id are documents of their own.  Rows that share an ``item_id``, also a missing
one, are one question with the terms of all.  Other columns are ignored.  Without documents or questions
nothing is found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeyard.llm.storage import read, written

#: Every byte as part of a term, with A to Z lower-cased, or as a space between terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of a text that are split into terms at once, and terms of questions that are searched for in one pass.
SLICE, QUESTION_TERMS = 1 << 20, 200_000
#: Documents that are searched first, and the share of a question's squared length that its heaviest terms hold.
FIRST_DOCUMENTS, HEAVY = 16_384, 0.9


def terms_of(text: bytes | None) -> Counter:
    """How often each term occurs in a text, split a slice at a time."""
    plain, found, begin = (text or b"").translate(TERM_BYTES), Counter(), 0
    while begin < len(plain):
        end = plain.find(b" ", begin + SLICE)
        end = len(plain) if end < 0 else end
        found.update(plain[begin:end].split())
        begin = end
    return found


def question_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and ``term``, each pair once."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(item, term) for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True) for term in terms_of(text)]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.binary())], names=["item_id", "term"])

    return items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).mapInArrow(split, "item_id long, term binary").distinct()


def document_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number ``n`` of its terms, and number and frequency of those that are ``known``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, often = [], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                own = [(known[term], times) for term, times in found.items() if term in known]
                n.append(found.total())
                terms.append([t for t, _ in own])
                often.append([times for _, times in own])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "often"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(count, "doc_id long, n long, terms array<int>, often array<long>")


class Question:
    """A question's terms by falling weight, with the lengths of its vector and of what follows the heavy terms."""

    def __init__(self, terms: list[int], weights: np.ndarray):
        order = np.argsort(-weights[terms], kind="stable")
        self.terms = np.array(terms, np.int64)[order]
        self.weights = weights[self.terms]
        squares = np.cumsum(self.weights.astype(float) ** 2)
        self.length = math.sqrt(squares[-1])
        self.heavy = int(np.searchsorted(squares, HEAVY * squares[-1])) + 1
        self.rest = math.sqrt(max(squares[-1] - squares[min(self.heavy, len(squares)) - 1], 0.0))


class Bucket:
    """Documents of similar vector length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch):
        terms = batch.column("terms")
        self.ids, self.lengths = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        self.sizes = terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms, self.impacts = terms.flatten().to_numpy().astype(np.int64), batch.column("impacts").flatten().to_numpy()
        self.by_term = np.argsort(self.terms, kind="stable")
        self.sorted_terms, self.rows = self.terms[self.by_term], np.repeat(np.arange(len(self.ids)), self.sizes)[self.by_term]

    def candidates(self, question: Question, least: int) -> np.ndarray:
        """Rows that may reach the score ``least``."""
        if question.length * self.lengths.max() * (1 + 1e-9) < least:
            return np.zeros(0, np.int64)
        reached, used = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        heavy = question.terms[: question.heavy]
        for weight, begin, end in zip(question.weights.tolist(), np.searchsorted(self.sorted_terms, heavy), np.searchsorted(self.sorted_terms, heavy, "right"), strict=False):
            impacts = self.impacts[self.by_term[begin:end]].astype(float)
            reached[self.rows[begin:end]] += weight * impacts
            used[self.rows[begin:end]] += impacts * impacts
        left = np.sqrt(np.maximum(self.lengths**2 * (1 + 1e-9) - used, 0))
        return np.flatnonzero((reached + question.rest * left) * (1 + 1e-9) >= least)

    def scores(self, rows: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Scores of some rows in 64-bit integers."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        sums = np.concatenate([[0], np.cumsum(weight_of[self.terms[at]] * self.impacts[at])])
        return sums[ends] - sums[ends - sizes]


def search_buckets(vectors: DataFrame, questions: list[tuple[int | None, list[int]]], weights: np.ndarray, least: dict, k: int) -> DataFrame:
    """Each partition's ``k`` best documents for every question, as far as they reach the score ``least`` names."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(item, Question(terms, weights)) for item, terms in questions]
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in asked}
        limits = {item: max(1, least.get(item, 1)) for item, _ in asked}
        weight_of = np.zeros_like(weights)
        for batch in batches:
            if not len(batch):
                continue
            bucket = Bucket(batch)
            for item, question in asked:
                rows = bucket.candidates(question, limits[item])
                if not len(rows):
                    continue
                weight_of[question.terms] = question.weights
                scores = bucket.scores(rows, weight_of)
                weight_of[question.terms] = 0
                enough = scores >= limits[item]
                scores, ids = np.concatenate([best[item][0], scores[enough]]), np.concatenate([best[item][1], bucket.ids[rows][enough]])
                order = np.lexsort((ids, -scores))[:k]
                best[item] = scores[order], ids[order]
                if len(order) == k:
                    limits[item] = int(scores[order[-1]])
        for item, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return vectors.select("doc_id", "terms", "impacts", "length").mapInArrow(search, "item_id long, doc_id long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_block(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """``ranked_search`` for questions with a bounded number of terms."""
    known: dict[bytes, int] = {}
    asked: dict[int | None, list[int]] = {}
    for row in terms.toLocalIterator():
        asked.setdefault(row.item_id, []).append(known.setdefault(bytes(row.term), len(known)))
    counted = written(document_terms(docs, known).where("n > 0"), "document-terms")
    all_docs, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(known), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * all_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    # an impact grows with the term's frequency, less so in a text that is longer than the average
    longer = F.expr(f"50 + (50 * n * {all_docs}L) DIV {max(all_terms, 1)}L")
    impacts = F.expr("transform(often, tf -> (1000000000L * tf) DIV (1000L * tf + 20L * longer))")
    length = F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    vectors = counted.where("doc_id IS NOT NULL AND size(terms) > 0").withColumn("longer", longer).withColumn("impacts", impacts).select("doc_id", "terms", "impacts", length.alias("length"))
    order = [F.desc("length"), "doc_id"]
    vectors = written(vectors.repartitionByRange(*order).sortWithinPartitions(*order), "document-vectors")

    share = max(0.0, 1 - FIRST_DOCUMENTS / max(all_docs, 1))
    edge = vectors.agg(F.percentile_approx("length", share, 10_000)).first()[0] or 0.0
    questions = list(asked.items())
    first = written(ranked(search_buckets(vectors.where(F.col("length") >= edge), questions, weights, {}, k), k), "first-found")
    least = {row.item_id: row.score for row in first.where(F.col("rank") == k).toLocalIterator()}
    others = search_buckets(vectors.where(F.col("length") < edge), questions, weights, least, k)
    return first.select("item_id", "doc_id", "score").unionByName(others)


def ranked_search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``k`` best of ``docs`` for the text of each of ``items``.

    Equal scores are ranked by ``doc_id``, and documents without a common term are left out.  Each pass over the
    documents serves as many questions as have 200,000 terms together, so what tasks and driver hold is bounded.
    """
    terms = written(question_terms(items), "question-terms")
    passes = max(1, math.ceil(terms.count() / QUESTION_TERMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = search_block(docs, terms.where(block == 0), k)
    for number in range(1, passes):
        found = found.unionByName(search_block(docs, terms.where(block == number), k))
    return ranked(found, k)


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for the text of every benchmark item."""
    return ranked_search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=50)
