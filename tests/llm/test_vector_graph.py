"""Near-duplicate vectors against comparing all pairs."""

import numpy as np
import pytest

from tradeyard.llm import vector_graph

VECTORS = "vec_id long, embedding array<double>, n_links string"


def brute(rows, least):
    known = {}
    for k, v in rows:
        if v and None not in v and np.isfinite(v).all() and any(v):
            known[k] = np.array(v) / np.linalg.norm(v)
    links = {k: {j for j in known if j != k and len(known[j]) == len(known[k]) and known[j] @ known[k] >= least} if k in known else set() for k, _ in rows}
    result = {}
    for k in links:
        reached, new = {k}, {k}
        while new:
            new = set().union(*(links[j] for j in new)) - reached
            reached |= new
        result[k] = (len(links[k]), min(reached), min(reached) == k)
    return result


def near(rng, centre, noise, n):
    return (centre + rng.normal(size=(n, len(centre))) * noise).tolist()


@pytest.mark.parametrize("sizes", [{}, {"SHARD_ROWS": 40, "REGION_ROWS": 100, "SEARCHES": 50, "TOGETHER": 16}])
def test_links_equal_brute_force(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(vector_graph, name, value)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 24)).tolist()
    for k in range(30):
        vectors += near(rng, np.array(vectors[k]), 0.15, 1 + k % 5)  # around the limit
    vectors += near(rng, np.array(vectors[50]), 0.02, 250)  # one large group of near copies
    vectors += [vectors[60]] * 40 + [[3 * x for x in vectors[60]]]  # equal ones, and one that only points the same way
    order = rng.permutation(len(vectors))
    rows = [(int(k), vectors[j]) for k, j in enumerate(order)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 24), (2003, [1.0, None] + [0.0] * 22), (2004, [float("nan")] * 24), (2005, [float("inf")] + [1.0] * 23),
             (2006, [1.0, 2.0]), (2007, [1.0, 2.01]), (2008, vectors[0][:-1])]
    df = spark.createDataFrame([(*row, "clash") for row in [*rows, rows[0], (None, vectors[0])]], VECTORS)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_graph.near_duplicates(df.repartition(4), 0.95).collect()}
    expected = brute(rows, 0.95)
    assert found.keys() == expected.keys()
    assert all(found[k][0] <= expected[k][0] for k in found)  # none below the limit
    assert sum(n for n, _, _ in found.values()) >= 0.99 * sum(n for n, _, _ in expected.values())
    assert sum(found[k][1:] == expected[k][1:] for k in found) >= 0.99 * len(found)


def test_empty_table(spark):
    assert vector_graph.near_duplicates(spark.createDataFrame([], VECTORS), 0.95).count() == 0


def test_search_returns_the_pairs_in_range():
    """A search lists what it finds, so its cost does not follow the number of vectors beside it."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16))
    vectors[400:] = vectors[:200] + rng.normal(size=(200, 16)) * 0.1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vector_graph.pruned_neighbours(vectors)
    lists = np.full((600, max(map(len, near))), -1)
    for k, own in enumerate(near):
        lists[k, : len(own)] = own
    who, where = vector_graph.in_range(vectors, np.arange(600), vectors, lists, np.array([0]), 0.95)
    assert sorted(zip(who.tolist(), where.tolist(), strict=True)) == [tuple(p) for p in np.argwhere(vectors @ vectors.T >= 0.95).tolist()]
