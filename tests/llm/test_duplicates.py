"""Deduplication operators against brute force on rows made up for the test."""

import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeyard.llm import line_dedup, marks, near_join, paragraph_dedup, repeated_bytes

SCHEMA = "doc_id long, text string, key string, id string, first int, row int"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies in a chain, shared passages, and odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(("ba", "ko", "ri", "té", "mun")) for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(60)) + ". "
    texts, chain = [None, "", "  \n ", "one two", "one two", "x " * 300], [word() for _ in range(90)]
    for k in range(70):
        body = "\n".join(" ".join(word() for _ in range(rng.randint(3, 40))) + "." for _ in range(3))
        texts.append(body[: len(body) // 2] + passage + body[len(body) // 2 :] if k % 5 == 0 else body)
        if k % 3 == 0:
            chain[rng.randrange(len(chain))] = word()
            texts.append(" ".join(chain))
        if k % 10 == 0:
            texts.append(body)
    return list(enumerate(texts)), spark.createDataFrame([(k, text, "k", "i", 1, 2) for k, text in enumerate(texts)], SCHEMA).repartition(3)


def ngrams(text):
    words = (text or "").split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_classes(docs):
    rows, df = docs
    sets, root, linked = {k: ngrams(text) for k, text in rows}, {k: k for k, _ in rows}, {k: set() for k, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
                if sets[a] != sets[b]:
                    linked[a].add(sets[b])
                    linked[b].add(sets[a])
    found = near_join.near_classes(df.select(df.doc_id.alias("id"), "text")).collect()
    assert {row.id: (row.class_id, row.links) for row in found} == {k: (root[k], len(linked[k])) for k in root}
    kept = near_join.keep_one_of_each(df)
    assert kept.columns == df.columns and {row.doc_id for row in kept.collect()} == set(root.values())


def test_large_buckets_are_tiled(docs, monkeypatch):
    rows, df = docs
    texts = df.select(df.doc_id.alias("id"), "text")
    whole = {tuple(row) for row in near_join.near_classes(texts).collect()}
    monkeypatch.setattr(near_join, "TILE_SHINGLES", 500)
    assert {tuple(row) for row in near_join.near_classes(texts).collect()} == whole


@pytest.mark.parametrize("block", [10_000, 2])
def test_repeated_bytes(docs, monkeypatch, block):
    monkeypatch.setattr(repeated_bytes, "BLOCK_PHRASES", block)
    rows, df = docs
    seen, expected = set(), {}
    for k, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        left = bytes(x for x, out in zip(data, gone, strict=True) if not out)
        expected[k] = (len(data), sum(gone), sha256(left).hexdigest())
    found = repeated_bytes.remove_repeats(df).collect()
    assert {row.doc_id: (row.n_bytes, sum(s.end - s.begin for s in row.spans), row.kept_sha256) for row in found} == expected
    assert sum(gone for _, gone, _ in expected.values()) > 5000


def distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
        last = now
    return last[-1]


def test_repeated_lines(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(10, 40))) for _ in range(25)]
    rows = [(0, None), (1, ""), (2, " \n\n")]
    for k in range(3, 60):
        lines = []
        for line in rng.choices(base, k=3):
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(line))
                line = rng.choice((line[:at] + line[at + 1 :], line[:at] + "é" + line[at:], line[:at] + "z" + line[at + 1 :]))
            lines.append(line)
        rows.append((k, "\n".join(lines)))
    df = spark.createDataFrame([(*row, "k", "i", 1, 2) for row in rows], SCHEMA).repartition(3)
    places = [(k, n, line) for k, text in rows for n, line in enumerate((text or "").split("\n")) if line.strip()]
    expected = {}
    for at, (k, n, line) in enumerate(places):
        limit = lambda other: sum(min(len(line), len(other)) >= least for least in (12, 24))
        near = lambda other: distance(line, other) <= limit(other)
        expected.setdefault(k, set()).update({n} if any(near(other) for _, _, other in places[:at]) else ())
    assert {row.doc_id: set(row.removed) for row in line_dedup.repeated_lines(df).collect()} == expected
    left = line_dedup.drop_repeated_lines(df)
    texts = {row.doc_id: row.text for row in left.collect()}
    assert left.columns == df.columns
    assert texts == {k: text if not expected.get(k) else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in expected[k]) for k, text in rows if not expected.get(k) or len(expected[k]) < 3}


def test_repeated_paragraphs(docs):
    rows, df = docs
    found = {(row.doc_id, row.number) for row in paragraph_dedup.repeated_paragraphs(df).collect()}
    seen = set()
    for k, text in rows:
        assert "".join(paragraph_dedup.paragraphs(text or "")) == (text or "")
        for n, piece in enumerate(paragraph_dedup.paragraphs(text or "")):
            if len(piece.split()) >= paragraph_dedup.LEAST_WORDS:
                assert (k, n) in found or ngrams(piece) not in seen
                seen.add(ngrams(piece))


def test_passages_pasted_into_lines(spark):
    """Passages made up for the test are found wherever they are pasted, up to the sentences around their ends."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() + rng.choice(("", "", "", "", "", "", ".")) for _ in range(n))
    rows, planted = [], []
    for _ in range(60):
        passage = prose(55)
        for _ in range(2):
            before = prose(rng.randint(5, 40))
            planted.append((len(before) + 1, len(before) + 1 + len(passage)))
            rows.append((len(rows), f"{before} {passage} {prose(rng.randint(5, 40))}"))
    found = {(row.doc_id, row.number) for row in paragraph_dedup.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found and all(doc % 2 for doc, _ in found)
    gone = []
    for (doc, text), (begin, end) in list(zip(rows, planted, strict=True))[1::2]:
        at, inside = 0, 0
        for number, piece in enumerate(paragraph_dedup.paragraphs(text)):
            if (doc, number) in found and begin <= at and at + len(piece.rstrip()) <= end:
                inside += len(piece.split())
            at += len(piece)
        gone.append(inside)
    assert min(gone) >= 10 and sum(gone) > 0.6 * 55 * len(gone)


def test_short_lines_repeat(spark):
    """Lines of fewer than ten words are judged together with their neighbours."""
    lines = ["one two three four five six seven eight nine", "red blue green white black pink grey gold brown"]
    poem = "\n".join(f"verse {k} is short." for k in range(20))
    texts = ["\n".join(lines), "\n".join(["zero" + lines[0][3:], lines[1]]), poem, poem, "verse 3 is short."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(row.doc_id, row.number) for row in paragraph_dedup.repeated_paragraphs(rows).collect()}
    assert found == {(1, 0), (1, 1), *((3, k) for k in range(20))}


def test_empty_tables(docs):
    none = docs[1].where("false")
    assert near_join.keep_one_of_each(none).count() == 0
    assert repeated_bytes.remove_repeats(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert paragraph_dedup.repeated_paragraphs(none).count() == 0


def test_a_bucket_of_many_short_texts_is_cut_into_small_tiles(spark):
    """20,000 texts that share one band: no two blocks hold more than some thousand of them."""
    signed = spark.range(20_000).select("id", F.lit(20).cast("long").alias("size"), F.array(F.lit(7).cast("long")).alias("bands"))
    tiles, shelves = near_join.bucket_tiles(signed)
    blocks = tiles.select("id", F.explode("tiles").alias("tile")).groupBy("tile.low", "tile.high").agg(F.count_distinct("id").alias("texts"))
    assert blocks.agg(F.max("texts")).first()[0] < 5000 and tiles.count() == 20_000 and shelves > 1


def test_blank_lines_stay_whatever_ends_them(spark):
    docs = spark.createDataFrame([(k, f"line {k * 1000} of its own, unlike the rest: {'xyz'[k] * 30}\r\n\r\n \t\r\nend {k}\r", "k", "i", 1, 1) for k in range(3)], SCHEMA)
    assert line_dedup.drop_repeated_lines(docs).exceptAll(docs).count() == 0 and line_dedup.drop_repeated_lines(docs).count() == 3


def test_near_lines_meet_under_a_segment_of_their_own(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(60):
        one = "".join(rng.choices("abcdéß한🙂 ", k=rng.randint(26, 60)))
        other = list(one)
        for _ in range(2):
            at = rng.randrange(len(other))
            other[at : at + rng.randint(0, 1)] = rng.choice(["", "x"])
        pairs.append((one, "".join(other)))
    lines = spark.createDataFrame([(2 * k + side, line) for k, pair in enumerate(pairs) for side, line in enumerate(pair)], "key long, line string")
    found: dict[int, dict[int, bool]] = {}
    for row in line_dedup.entries(lines, 2).collect():
        of_line = found.setdefault(row["key"], {})
        of_line[row["entry"]] = of_line.get(row["entry"], False) or row["own"]
    for k in range(len(pairs)):
        one, other = found[2 * k], found[2 * k + 1]
        assert any(one[entry] or other[entry] for entry in one.keys() & other.keys()), pairs[k]


def test_only_lines_with_a_like_one_are_compared(spark):
    """Texts of lines like no other stay where they are; near lines are compared at all lengths, copies of one line are not."""
    rng = random.Random(3)
    line = lambda length: "".join(rng.choices("abcdefghijklmnopéß한🙂 ", k=length))
    rows, near = [line(rng.randint(24, 300)) for _ in range(2000)], set()
    rows += rows[:50]
    for length in [*range(24, 70), *range(94, 100), *range(126, 134), *range(254, 262)] * 3:
        one = other = line(length)
        for _ in range(2 if length > 25 else 1):
            at = rng.randrange(len(other))
            other = other[:at] + rng.choice(["", "x", other[at] + "y"]) + other[at + 1 :]
        near |= {one, other} if one != other else set()
        rows += [one, other]
    lines = line_dedup.split_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    found = [row.line for row in line_dedup.compared_lines(lines, 2).where("length(line) > 24").collect()]
    assert len(found) == len(set(found)) and set(found) == {x for x in near if len(x) > 24}


def test_comparing_a_tile_takes_little_more_than_its_matrix():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 1 << 32, 12, dtype=np.uint32)) for _ in range(2400)]
    sets[7] = sets[2000]
    tracemalloc.start()
    like = near_join.similar_pairs(sets, 0.8)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.argwhere(like).tolist() == [[7, 2000], [2000, 7]]
    assert most < 15 * len(sets) ** 2


def test_most_rows_that_a_join_would_drop_are_ruled_out(spark):
    wanted = spark.range(0, 100_000, 100)
    rows = spark.range(100_000).union(spark.sql("SELECT CAST(NULL AS LONG)"))
    kept = [row.id for row in marks.likely_rows(rows, "id", wanted).collect()]
    assert {*range(0, 100_000, 100)} <= set(kept) and len(kept) < 1100
    more = {row.id for row in marks.likely_rows(rows, "id", wanted, anyway=F.col("id") % 100 == 7).collect()}
    assert more == set(kept) | {*range(7, 100_000, 100)}
