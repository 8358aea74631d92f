"""Vector searches, source mixing and packing against brute force."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeyard.llm import exact_topk, mixing, nearest, packing

DOCS = "doc_id long, text string, lang string, source string, size long"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.normal(size=8)]) for k in range(300)]
    rows[40] = (40, rows[41][1])  # a tie
    rows += [(300, None), (305, []), (310, [0.0] * 8), (320, [1.0, None] + [0.0] * 6), (340, [float("nan")] * 8), (360, [float("inf")] * 8)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("clash"))


def brute(rows, every, k, change, zeros):
    known = {i: change(np.array(v, np.float32).astype(float)) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    known = {i: v for i, v in known.items() if zeros or v.any()}
    return {q: sorted((-float((known[q] * v).sum()), i) for i, v in known.items() if i != q)[:k] for q in known if q % every == 0}


@pytest.mark.parametrize("search, every, k, change, zeros", [(lambda df: nearest.nearest_neighbours(df, 20, 5), 20, 5, lambda v: v, False), (lambda df: exact_topk.whole_number_search(df, 10, 5, 1024), 10, 5, lambda v: np.floor(v * 1024), True)])
def test_searches_equal_brute_force(vectors, search, every, k, change, zeros):
    rows, df = vectors
    found = {}
    for row in search(df).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    expected = brute(rows, every, k, change, zeros)
    assert {q: [i for i, _ in own] for q, own in found.items()} == {q: [i for _, i in own] for q, own in expected.items()}
    for q, own in found.items():
        assert np.allclose([s for _, s in own], [-s for s, _ in expected[q]], rtol=1e-12)
    assert search(df.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1e3, 1e9, 1e12])
def test_large_components_are_scored_exactly(size):
    vectors = np.floor(np.random.default_rng(4).normal(size=(40, 6)) * size)
    vectors[7] = vectors[8]
    ids, some = np.arange(40), np.arange(0, 40, 7)
    found = exact_topk.top_by_blocks(some, vectors[some], ids, vectors, 5)
    expected = []
    for q in some.tolist():
        scores = [(-min(max(sum(int(a) * int(b) for a, b in zip(vectors[q], vectors[k], strict=True)), -(2**63)), 2**63 - 1), k) for k in range(40) if k != q]
        expected += [(q, k, -score) for score, k in sorted(scores)[:5]]
    assert list(zip(*(column.tolist() for column in found), strict=True)) == expected


def test_mix_reaches_targets(spark):
    rows = [(k, "w " * (k % 7 * 10), None, source, 9) for k in range(200) for source in [("a", "b", None, "c")[k % 4] if k % 3 else "a"]]
    rows += [(500, None, None, "b", 9), (501, "", None, "empty", 9), (3, "w " * 30, None, "a", 9)]
    sizes = mixing.document_sizes(spark.createDataFrame(rows, DOCS))
    taken = mixing.take_words(sizes, mixing.source_thresholds(sizes, (3, 1, 2), 1.5, 2.0))
    assert taken.count() == len(rows) and taken.where("taken > 2 * size OR taken < 0").count() == 0
    by_source = taken.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(row.taken - row.target) <= 2 for row in by_source)
    assert sum(row.target for row in by_source) == pytest.approx(1.5 * sum(row.source_size for row in by_source))


def test_thinning_keeps_whole_rows(spark):
    docs = spark.createDataFrame([(k, "w " * 20, "en", "big" if k % 2 else "small", k) for k in range(400)], DOCS)
    kept = mixing.thin_sources(docs, (1, 1), 0.9)
    assert kept.columns == docs.columns and 340 <= kept.count() <= 380 and kept.exceptAll(docs).count() == 0
    assert mixing.thin_sources(docs.limit(0), (1, 1), 0.9).count() == 0


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Übung macht, den MEISTER! it's 12,5 % <|endoftext|> x y é", "word " * 5000, *("Some text of number %d. " % k * (k % 90) for k in range(150))]
    docs = spark.createDataFrame([(k, text, "en", "s", 1) for k, text in enumerate(texts)], DOCS).repartition(2)
    pieces = packing.packed_pieces(docs, path).collect()
    tokenizer, by_doc, filled = Tokenizer.from_file(path), {}, {}
    for piece in pieces:
        by_doc.setdefault(piece.doc_id, []).append(piece)
        filled.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for k, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted(by_doc[k], key=lambda piece: piece.start)
        assert [piece.start for piece in own] == [sum(p.length for p in own[:n]) for n in range(len(own))]
        assert sum(piece.length for piece in own) == len(ids) == own[0].doc_tokens
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own)
    for parts in filled.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] in {1 << n for n in range(12)}
    assert packing.packed_pieces(docs.limit(0), path).count() == 0


def test_forgotten_words_are_encoded_anew():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [b"One word, two words; a third.", b"Caf\xc3\xa9, word. A Fourth, third!", b"one caf\xc3\xa9; the fourth: 12 words"]
    words = packing.WordTokenizer(path)
    for text in texts * 2:
        assert words.encode([text])[0].tolist() == words.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        words.forget(4)
        assert [*words.known] == [b"One", b"word,", b"two", b"words;"]
