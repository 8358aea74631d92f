"""Packing tokenised documents into training sequences with little padding.

Documents are placed online by the sum-of-squares rule: an array counts the partially filled sequences
of every fill level, and a document goes to the level that leaves the sum of the squared counts
smallest.  That keeps many different gaps in stock, so later documents tend to fill sequences exactly.
Each task packs the documents it reads; nothing is shuffled.

Texts are tokenised whole.  Null and empty texts consist of the end token alone.  Repeated rows are
packed like any others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.llm.batches import text_slices
from tradeyard.llm.storage import read

PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Words whose ids a task remembers, and tokens it holds in partially filled sequences before it closes them.
MOST_WORDS, MOST_HELD = 1_000_000, 16_000_000
#: Words that a Python worker still remembers between tasks, when other steps need the memory.
KEPT_WORDS = 150_000


class WordTokenizer:
    """Token ids of many texts at once; every distinct word is encoded once and then looked up.

    It serves tokenizers that lower-case, drop white space and keep runs of letters apart from runs of
    marks, so that the ids of a text are those of its words.  Most words are Latin letters with marks
    behind; their letters go straight to the tokenizer's model.  Any other word is encoded in full.
    """

    plain = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # the model sees bytes as characters: printable ones as themselves, the others from 256 on
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*shown}))}
        self.known, self.parts = Numbered(), {}
        self.ids, self.begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def forget(self, kept: int) -> None:
        """Keeps so many of the words met first; common words are among them."""
        self.known = Numbered(islice(self.known.items(), kept))
        self.begins = self.begins[: len(self.known) + 1].copy()
        self.ids = self.ids[: self.begins[-1]].copy()

    def of_letters(self, run: str) -> list[int]:
        if (ids := self.parts.get(run)) is None:
            word = run.encode()
            number = self.known.get(word, len(self.begins))
            if number < len(self.begins) - 1:
                ids = self.ids[self.begins[number] : self.begins[number + 1]].tolist()
            else:
                seen = run if run.isascii() else "".join(map(self.letters.__getitem__, word))
                ids = [token.id for token in self.tokenizer.model.tokenize(seen)]
            self.parts[run] = ids
        return ids

    def of_word(self, word: str) -> list[int]:
        if match := self.plain.fullmatch(word):
            ids = self.of_letters(match[1].lower())
            return ids + self.of_letters(match[2]) if match[2] else ids
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each text; null is taken as empty."""
        if len(self.known) > MOST_WORDS:
            self.forget(MOST_WORDS // 2)
        before = len(self.known)
        numbers = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in ((text or b"").split() for text in texts)]
        if len(self.known) > before:
            new = [self.of_word(word.decode()) for word in islice(self.known, before, None)]
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum([len(ids) for ids in new])])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.uint32)])
            self.parts = {}  # from now on their ids are looked up by word
        return [self.of_numbers(word) for word in numbers]

    def of_numbers(self, word: np.ndarray) -> np.ndarray:
        lengths = self.begins[word + 1] - self.begins[word]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(self.begins[word] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Numbered(dict):
    """Gives every new key the next number."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that what it knows of words is kept."""
    return WordTokenizer(path)


class Packer:
    """Fills sequences of ``length`` tokens.  A piece is (doc_id, start, doc_tokens, ids)."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.open: list[list[list[tuple]]] = [[] for _ in range(length)]  # by fill level: sequences of pieces
        self.count = np.zeros(length + 1)
        self.count[length] = -0.5  # a full sequence adds nothing to the sum of squares
        self.held = 0
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            self.done.append((doc_id, start, doc_tokens, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def place(self, piece: tuple) -> None:
        size = len(piece[3])
        here, there = self.count[1 : self.length - size + 1], self.count[size + 1 :]
        change = np.where(here > 0, there - here + 0.5, np.inf)  # half the change of the sum of squares, less a half
        level = int(np.argmin(change)) + 1 if len(change) else 0
        if not level or change[level - 1] >= self.count[size]:
            level = 0
        pieces = self.open[level].pop() if level else []
        self.count[level] -= level > 0
        pieces.append(piece)
        if level + size == self.length:
            self.close(pieces)
            self.held -= level
        else:
            self.open[level + size].append(pieces)
            self.count[level + size] += 1
            self.held += size
        if self.held > MOST_HELD:
            self.finish()

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """A document longer than a sequence fills sequences of its own; its rest is placed."""
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            self.close([(doc_id, start, len(ids), ids[start : start + self.length])])
        if whole < len(ids):
            self.place((doc_id, whole, len(ids), ids[whole:].copy()))

    def finish(self) -> None:
        """Fills the gaps of the partially filled sequences by cutting the emptiest of them up.

        The tokens left at the end go to sequences of a power of two, which need no padding.
        """
        left = [pieces for level in reversed(self.open) for pieces in level]
        room, pieces = self.length, []
        total = sum(len(piece[3]) for sequence in left for piece in sequence)
        room = min(self.length, 1 << total.bit_length() - 1) if total else 0
        for doc_id, start, doc_tokens, ids in (piece for sequence in left for piece in sequence):
            while len(ids):
                part, ids = ids[:room], ids[room:]
                pieces.append((doc_id, start, doc_tokens, part))
                start, room, total = start + len(part), room - len(part), total - len(part)
                if not room:
                    self.close(pieces)
                    room, pieces = min(self.length, 1 << total.bit_length() - 1) if total else 0, []
        self.open = [[] for _ in range(self.length)]
        self.count[: self.length] = 0
        self.held = 0

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = [pa.int64()] * 5 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence, and its
    token ids as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.  ``end_id`` follows each
    document.  Every sequence holds ``length`` tokens, or a smaller power of two at the end of a task.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        for part in text_slices(batches, "text", 4_000_000):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), words.encode(texts), strict=True):
                packer.add(doc_id, np.append(ids, np.uint32(end_id)))
            yield packer.take()
        words.forget(KEPT_WORDS)
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` packed into sequences of 2048 tokens, with a checksum in place of each piece's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, end_id=1).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece."""
    return packed_pieces(read(spark, tables_dir, "documents"))
