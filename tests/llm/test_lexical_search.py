"""Ranked search against scoring every document in plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tradeyard.llm import lexical_search

DOCS = "doc_id long, text string, score string"
ITEMS = "item_id long, text string, rank string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def table(spark, rows, schema):
    """The rows with a column whose name clashes with one of the result."""
    return spark.createDataFrame([(*row, "clash") for row in rows], schema)


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    counts = [(doc, Counter(split(text))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    N, L, df = len(counts), sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(split(text))
    rows = []
    for item, terms in asked.items():
        scores = []
        for doc, c in counts:
            m = 50 + (50 * c.total() * N) // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("first, terms, size", [(16_384, 200_000, 1 << 20), (10, 30, 7)])
def test_search_equals_scoring_everything(spark, monkeypatch, first, terms, size):
    for name, value in (("FIRST_DOCUMENTS", first), ("QUESTION_TERMS", terms), ("SLICE", size)):
        monkeypatch.setattr(lexical_search, name, value)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # several buckets
    rng = np.random.default_rng(5)
    words = [*"the of and Übung é x 北京 l'été A1 zwei_drei Don't".split(" "), *(f"w{k}" for k in range(300))]
    text = lambda n: " ".join(words[min(int(rng.zipf(1.3)) - 1, len(words) - 1)] for _ in range(n))
    docs = [(k, text(int(rng.integers(0, 60)))) for k in range(400)]
    docs += [(k, docs[7][1]) for k in range(400, 500)]  # ties
    docs += [(500, None), (501, ""), (502, " .,; "), (503, "w7 " * 3000), (None, "w7 w8"), (504, docs[9][1]), (504, docs[9][1])]
    items = [(k, text(12)) for k in range(20)] + [(20, None), (21, "nowhere"), (22, docs[7][1]), (23, "w7"), (23, "w8 w8"), (None, "w9 THE")]
    found = lexical_search.ranked_search(table(spark, docs, DOCS).repartition(3), table(spark, items, ITEMS), k=10)
    rows = sorted(map(tuple, found.collect()), key=str)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert rows == brute(docs, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "c")], DOCS), spark.createDataFrame([(1, "a", "c")], ITEMS)
    assert lexical_search.ranked_search(docs.limit(0), items, 5).count() == 0
    assert lexical_search.ranked_search(docs, items.limit(0), 5).count() == 0
    assert lexical_search.ranked_search(docs, items, 5).count() == 1
