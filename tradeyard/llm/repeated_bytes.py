"""Removing long byte strings that occur earlier in the corpus, found with prefix-free parsing.

Every text is parsed at triggers: in each window of ``length`` bytes, the place with the least rolling
hash.  The windows that share a trigger start in one phrase.  Equal windows have equal triggers at equal
distances, so a repeat can only lie in two phrases with the same trigger.  That splits the search in
three, each an aggregate or a join over rows far fewer than the bytes:

* phrases whose trigger occurs once hold no repeats;
* of equal phrases, all windows but those of the first are repeats, so only the dictionary of distinct
  phrases needs a closer look;
* distinct phrases that share a trigger are compared window by window, in blocks of bounded size; only
  what is new in one block of a very common trigger is compared with the other blocks.

Texts are UTF-8 bytes, null ones empty.  Repeats are judged on the input, never on what is left of it.
Rows that repeat a document id and its text are both measured as the one document they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.llm.batches import text_slices
from tradeyard.llm.shingles import byte_sums, mixed, string_hashes
from tradeyard.llm.storage import read, written

LENGTH = 100
#: Bytes whose rolling hash can be a trigger.
TRIGGER = 32
SLICE_BYTES = 1_000_000
#: Distinct phrases that are compared in one block.
BLOCK_PHRASES = 10_000


def _texts(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a slice's texts in a row, and where each begins and the last one ends."""
    texts = [text or b"" for text in part.column("text").cast(pa.binary()).to_pylist()]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def phrases(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, trigger and content hash of every phrase."""
    windows = len(data) - length + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = byte_sums(data)
    hashes = string_hashes(sums, np.arange(len(data) - TRIGGER + 1), TRIGGER)
    bits = np.uint64(len(data).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the first one counts
    reach, span = length - TRIGGER + 1, 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    trigger = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:windows]
    inside = np.arange(windows) + length <= bounds[text + 1]
    new = np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(inside & new)
    # a phrase ends before the next one or with the last window inside its text
    starts = np.flatnonzero(new)
    after = np.append(starts, windows)[np.searchsorted(starts, first, side="right")]
    count = np.minimum(after, bounds[text[first] + 1] - length + 1) - first
    return text[first], first - bounds[text[first]], count, hashes[trigger[first]], string_hashes(sums, first, count + length - 1)


def parse(docs: DataFrame, length: int) -> DataFrame:
    """``trigger``, ``phrase`` (a hash of its content), ``doc_id``, ``start`` and ``windows`` of every phrase."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            text, start, count, trigger, content = phrases(*_texts(part), length)
            columns = [trigger.view(np.int64), content.view(np.int64), part.column("doc_id").take(pa.array(text)), start, count.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["trigger", "phrase", "doc_id", "start", "windows"])

    return docs.select("doc_id", "text").mapInArrow(cut, "trigger long, phrase long, doc_id long, start long, windows int")


def dictionary_texts(docs: DataFrame, parts: DataFrame, length: int) -> DataFrame:
    """The bytes of the given phrases (``doc_id`` and ``parts``), with where they lie and whom they meet."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            lists = part.column("parts")
            flat, text = lists.flatten(), np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            texts = part.column("text").cast(pa.binary()).to_pylist()
            ends = (flat.field("start").to_numpy() + flat.field("windows").to_numpy() + length - 1).tolist()
            pieces = [texts[k][begin:end] for k, begin, end in zip(text.tolist(), flat.field("start").to_pylist(), ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [flat.field("trigger"), flat.field("block"), flat.field("blocks"), part.column("doc_id").take(pa.array(text)), flat.field("start"), pa.array(pieces, pa.binary())],
                ["trigger", "block", "blocks", "doc_id", "start", "bytes"],
            )

    return docs.join(parts, "doc_id").mapInArrow(cut, "trigger long, block int, blocks int, doc_id long, start long, bytes binary")


def compare_windows(table: pa.Table, length: int) -> pa.Table:
    """Runs of windows that occur earlier under the same trigger and block.

    If the trigger has other blocks, the first of equal windows are returned too, ``open`` and with their
    hashes, to be compared with those of the other blocks.
    """
    table = table.combine_chunks()
    texts = table.column("bytes").to_pylist()
    count = np.array([len(text) - length + 1 for text in texts])
    phrase, before = np.repeat(np.arange(len(texts)), count), np.cumsum(count) - count
    at = np.arange(len(phrase)) - before[phrase]
    sums = byte_sums(np.frombuffer(b"".join(texts), np.uint8))
    begins = at + (before + np.arange(len(texts)) * (length - 1))[phrase]
    half = length - length // 2
    h1, h2 = (string_hashes(sums, begins + skip, half).view(np.int64) for skip in (0, length - half))
    trigger, block, blocks, doc, start = (table.column(name).to_numpy()[phrase] for name in ("trigger", "block", "blocks", "doc_id", "start"))
    start = start + at
    order = np.lexsort((start, doc, h2, h1, block, trigger))
    equal = np.ones(len(order) - 1, bool)
    for column in (trigger, block, h1, h2):
        equal &= column[order[1:]] == column[order[:-1]]
    again, first = order[1:][equal], order[np.concatenate([[True], ~equal])]
    again = again[np.lexsort((start[again], doc[again]))]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(doc[again]) != 0) | (np.diff(start[again]) != 1)])) if len(again) else again
    runs, first = again[new], first[blocks[first] > 1]
    both = np.concatenate([runs, first])
    windows = np.concatenate([np.diff(np.append(new, len(again))), np.ones(len(first), np.int64)]).astype(np.int32)
    is_open = np.arange(len(both)) >= len(runs)
    return pa.table({"doc_id": doc[both], "start": start[both], "windows": windows, "open": is_open, "h1": np.where(is_open, h1[both], 0), "h2": np.where(is_open, h2[both], 0)})


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``runs``, the starts and numbers of consecutive windows that occur earlier."""
    parsed = parse(docs, length)
    often = written(parsed.groupBy("trigger").count().where("count > 1").select("trigger"), "repeat-triggers")
    place = F.struct("doc_id", "start")
    candidates = written(parsed.join(often, "trigger", "left_semi"), "repeat-phrases")
    dictionary = written(candidates.groupBy("trigger", "phrase").agg(F.min(place).alias("first"), F.any_value("windows").alias("windows"), F.count("*").alias("times")), "repeat-dictionary")
    copies = candidates.join(dictionary.where("times > 1").select("trigger", "phrase", "first"), ["trigger", "phrase"]).where(place > F.col("first"))
    shared = written(dictionary.groupBy("trigger").count().where("count > 1"), "repeat-shared")
    shelves = (shared.agg(F.sum("count")).first()[0] or 0) // BLOCK_PHRASES + 1
    block = F.pmod(F.xxhash64("phrase"), F.col("blocks")).cast("int")
    met = dictionary.join(shared.select("trigger", F.ceil(F.col("count") / BLOCK_PHRASES).cast("int").alias("blocks")), "trigger")
    parts = met.withColumn("block", block).groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("first.start", "windows", "trigger", "block", "blocks")).alias("parts"))
    shelf = F.pmod(F.xxhash64("trigger", "block"), F.lit(shelves)).alias("shelf")
    compared = dictionary_texts(docs, parts, length).groupBy(shelf).applyInArrow(lambda table: compare_windows(table, length), "doc_id long, start long, windows int, open boolean, h1 long, h2 long")
    found = written(compared, "repeat-windows")
    still_open = found.where("open")
    firsts = still_open.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    later = still_open.join(firsts, ["h1", "h2"]).where(place > F.col("first"))
    runs = [part.select("doc_id", "start", "windows") for part in (copies, found.where("NOT open"), later)]
    return runs[0].union(runs[1]).union(runs[2]).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def removed_spans(size: int, starts: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Begin and end of the maximal stretches that the given runs of windows cover."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + windows + length - 1, -1)
    covered = np.concatenate([[False], np.cumsum(depth)[:-1] > 0, [False]])
    return np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` and a hash of the bytes left of every document."""

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 4_000_000):
            sizes, spans, hashes = [], [], []
            for text, runs in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("runs"), strict=True):
                text = text or b""
                sizes.append(len(text))
                cuts: list[list[int]] = []
                if runs.is_valid:
                    cuts = removed_spans(len(text), runs.values.field(0).to_numpy(), runs.values.field(1).to_numpy(), length).tolist()
                ends = [0, *(x for cut in cuts for x in cut), len(text)]
                hashes.append(sha256(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))).hexdigest())
                spans.append([{"begin": a, "end": b} for a, b in cuts])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(hashes, pa.string())], ["doc_id", "n_bytes", "spans", "kept_sha256"]
            )

    docs = docs.select("doc_id", "text")
    return docs.join(repeated_windows(docs, length), "doc_id", "left").mapInArrow(strip, "doc_id long, n_bytes long, spans array<struct<begin: long, end: long>>, kept_sha256 string")


def dedup_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier in the corpus."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return remove_repeats(read(spark, tables_dir, "documents")).select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
