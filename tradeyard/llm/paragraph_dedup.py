"""Removing text that repeats, exactly or nearly, within or across documents.

A text is seen as a row of sentences.  Sentences end at ``.``, ``!``, ``?`` and line breaks; long ones are
also cut where the words around a place say so, so that a passage is cut alike wherever it is pasted.

* Exact repeats: every sentence begins a stretch of whole sentences, and ends one, that is as short as
  ten words allow.  Stretches overlap, so all sentences in any run of whole sentences with ten words or
  more that occurs earlier are found, whatever stands around it.
* Near repeats: each text is also cut into paragraphs that do not overlap, short ones joined.  MinHash bands tuned for high
  recall bring like ones together, their exact Jaccard similarity decides, and connected paragraphs form
  a class of which the first one stays.

Null and empty texts have no sentences.  What repeats for fewer than ten words is kept.  Repeats are
judged on the input, never on what is left of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.llm.batches import text_slices
from tradeyard.llm.marks import likely_rows
from tradeyard.llm.near_join import near_classes
from tradeyard.llm.shingles import byte_sums, mixed, string_hashes
from tradeyard.llm.storage import read, written

LEAST_WORDS = 10
#: A cut inside a sentence has so many words of it on either side, and the least hash so many words around.
INNER_WORDS, INNER_REACH = 8, 3


@dataclass
class Sentences:
    """The sentences of several texts; all places but those of ``word_begins`` and ``word_ends`` count words."""

    data: bytes
    word_begins: np.ndarray
    word_ends: np.ndarray
    words: np.ndarray  # hashes
    begins: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # number of the text that each sentence is in
    number: np.ndarray  # of each sentence in its text, from 0
    closes: np.ndarray  # whether a paragraph ends with the sentence


def sentences(texts: list[bytes]) -> Sentences:
    """Cuts texts into sentences."""
    joined = b"\n".join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    word_begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    word_ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    words = string_hashes(byte_sums(data), word_begins, word_ends - word_begins)
    breaks = np.cumsum(data == 10)
    line_end = breaks[np.append(word_begins[1:], len(data)) - 1] > breaks[word_ends - 1]
    stop = line_end | np.isin(data[word_ends - 1], np.frombuffer(b".!?", np.uint8))
    count = len(words)
    around = np.pad(words, INNER_REACH, constant_values=np.iinfo(np.uint64).max)
    least = np.min([around[k : k + count] for k in range(2 * INNER_REACH + 1)], axis=0) == words
    stops, at = np.concatenate([[0], np.cumsum(stop)]), np.arange(count)
    inner = least & (at + 1 >= INNER_WORDS) & (stops[np.minimum(at + INNER_WORDS, count)] == stops[np.maximum(at + 1 - INNER_WORDS, 0)])
    last = np.flatnonzero(stop | inner)
    ends = last + 1
    begins = np.concatenate([[0], ends[:-1]])[: len(ends)]
    text = np.searchsorted(np.cumsum([1, *(len(x) + 1 for x in texts)]), word_begins[begins], side="right") - 1
    number = np.arange(len(text)) - np.searchsorted(text, text)
    return Sentences(joined, word_begins, word_ends, words, begins, ends, text, number, line_end[last] | stop[last] & (words[last] % np.uint64(2) == 1))


def paragraphs(text: str) -> list[str]:
    """The sentences of ``text`` with the white space after them; they join to ``text`` again."""
    found = sentences([text.encode()])
    cuts = [1, *found.word_begins[found.begins[1:]].tolist(), len(found.data) - 1]
    return [found.data[begin:end].decode() for begin, end in zip(cuts[:-1], cuts[1:], strict=True)]


def shortest_stretches(found: Sentences) -> tuple[np.ndarray, np.ndarray]:
    """First and last sentence of the shortest stretches of ten words or more that begin or end with each sentence."""
    every = np.arange(len(found.begins))
    last = np.searchsorted(found.ends, found.begins + LEAST_WORDS)
    first = np.searchsorted(found.begins, found.ends - LEAST_WORDS, side="right") - 1
    first, last = np.concatenate([every, first]), np.concatenate([last, every])
    some = (first >= 0) & (last < len(every))
    first, last = first[some], last[some]
    some = found.text[first] == found.text[last]
    return np.divmod(np.unique(first[some] * len(every) + last[some]), max(1, len(every)))


def joined_paragraphs(found: Sentences) -> list[tuple[int, int]]:
    """First and last sentence of paragraphs that do not overlap.

    Short ones are joined until they hold ten words, and what is left at the end of a text joins the one before.
    """
    result: list[tuple[int, int]] = []
    begin = 0
    for end in np.flatnonzero(found.closes).tolist():
        if found.ends[end] - found.begins[begin] >= LEAST_WORDS:
            result.append((begin, end))
        elif end + 1 < len(found.text) and found.text[end + 1] == found.text[end]:
            continue
        elif result and found.text[result[-1][0]] == found.text[end]:
            result[-1] = result[-1][0], end
        begin = end + 1
    return result


def _texts(part: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in part.column("text").cast(pa.binary()).to_pylist()]


def split_stretches(docs: DataFrame) -> DataFrame:
    """``key`` (a hash of the words), ``doc_id``, ``first`` and ``last`` sentence of every shortest stretch.

    ``again`` tells that the stretch occurs earlier in the same document.
    """

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2_000_000):
            found = sentences(_texts(part))
            first, last = shortest_stretches(found)
            key = string_hashes(byte_sums(found.words), found.begins[first], found.ends[last] - found.begins[first])
            text = found.text[first]
            again = np.ones(len(key), bool)
            again[np.unique(mixed(key + text.astype(np.uint64)), return_index=True)[1]] = False
            columns = [pa.array(key.view(np.int64)), part.column("doc_id").take(pa.array(text)), *(pa.array(found.number[k].astype(np.int32)) for k in (first, last)), pa.array(again)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "first", "last", "again"])

    return docs.select("doc_id", "text").mapInArrow(split, "key long, doc_id long, first int, last int, again boolean")


def split_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first`` and ``last`` sentence and ``text`` of paragraphs that do not overlap."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2_000_000):
            found = sentences(_texts(part))
            first, last = np.array(joined_paragraphs(found), np.int64).reshape(-1, 2).T
            begins, ends = found.word_begins[found.begins[first]], found.word_ends[found.ends[last] - 1]
            pieces = [found.data[begin:end] for begin, end in zip(begins.tolist(), ends.tolist(), strict=True)]
            columns = [part.column("doc_id").take(pa.array(found.text[first])), *(pa.array(found.number[k].astype(np.int32)) for k in (first, last)), pa.array(pieces, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "last", "text"])

    return docs.select("doc_id", "text").mapInArrow(split, "doc_id long, first int, last int, text string")


def exact_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first`` and ``last`` sentence of every shortest stretch that occurs earlier."""
    stretches = split_stretches(docs)
    held = stretches.where("NOT again").groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    shared = written(held.where("least < most").select("key", "least"), "paragraph-stretches")
    return likely_rows(stretches, "key", shared, anyway=F.col("again")).join(shared, "key", "left").where("again OR doc_id > least").select("doc_id", "first", "last")


def near_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first`` and ``last`` sentence of every paragraph that is like an earlier one."""
    pieces = written(split_paragraphs(docs).withColumn("id", F.monotonically_increasing_id()), "paragraphs")
    classes = near_classes(pieces.select("id", "text"), most_hashes=8)
    shared = classes.where((F.col("links") > 0) | (F.col("copies") > 1)).select("id", "class_id")
    places = pieces.select("id", F.struct("doc_id", "first", "last").alias("place")).join(shared, "id")
    first = places.groupBy("class_id").agg(F.min("place").alias("earliest"))
    return places.join(first, "class_id").where("place > earliest").select("place.*")


def removed_sentences(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed``, the numbers of its sentences in a stretch or paragraph that repeats an earlier one.

    Spans are gathered by document before they are counted out, since stretches overlap.
    """
    found = exact_repeats(docs).union(near_repeats(docs)).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    numbers = F.flatten(F.transform("spans", lambda span: F.sequence(span["first"], span["last"])))
    return found.select("doc_id", F.array_sort(F.array_distinct(numbers)).alias("removed"))


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``number`` of every repeated sentence."""
    return removed_sentences(docs).select("doc_id", F.explode("removed").alias("number"))


def dedup_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbers of the repeated sentences of every document, and how many there are."""
    docs = read(spark, tables_dir, "documents")
    every = docs.select("doc_id").join(removed_sentences(docs), "doc_id", "left").withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
    return every.select("doc_id", F.size("removed").alias("n_removed"), "removed")
