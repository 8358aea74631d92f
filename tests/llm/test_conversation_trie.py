"""The conversation trie against a plain one; all chat turns are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tradeyard.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute(sequences):
    """Nodes by their prefix: dict of sorted members, then totals over each subtree."""
    members = {}
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [p for p in members if p[: len(node)] == node]
        children = [p for p in below if len(p) == len(node) + 1]
        ends = ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
            sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("piece", [2, 64])
def test_trie_equals_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(trie, "PIECE", piece)
    rows, sequences = [], {}
    for conv in range(-3, 60):
        length = (conv * 7) % 12
        turns = [(("user", "bot")[d % 2], f"é{(conv // 10 if d < 4 else conv // 3 if d < 9 else conv) * (d > 1)}") for d in range(length)]
        sequences[conv] = turns
        rows += [(conv, d or None, role, text, "clash") for d, (role, text) in enumerate(turns)]
    sequences[100] = [("", ""), ("a", "bc")]
    sequences[101] = [("", ""), ("ab", "c")]
    sequences[102] = [("", ""), ("", ""), ("user", "x" * 50_000)]
    rows += [(100, 0, None, None, None), (100, 1, "a", "bc", None), (101, 0, None, "", None), (101, 1, "ab", "c", None),
             (102, 5, None, None, None), (102, 5, None, None, None), (102, 6, "user", "x" * 50_000, None), (None, 1, "user", "left out", None)]
    df = spark.createDataFrame(rows, TURNS).repartition(3)
    found = trie.prefix_trie(df, spark.createDataFrame([(c,) for c in [*sequences, None]], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == brute(sequences)


def test_one_long_conversation_and_many_equal_ones(spark):
    """No piece of work grows with a conversation or a group of copies, yet the result is whole."""
    long = spark.range(5000).select(F.lit(0).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    copies = spark.range(1, 9001).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), F.lit("0").alias("text"))
    found = {r.depth: r for r in trie.prefix_trie(long.unionByName(copies)).collect()}
    assert len(found) == 5001 and found[1].n_convs == 9001 and found[0].saved_tokens == 9000 and found[2].n_leaves == 1
    assert found[1].ends_sha256 == hashlib.sha256(",".join(map(str, range(1, 9001))).encode()).hexdigest()


def test_empty_table(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
