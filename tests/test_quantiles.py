"""Exact median by distributed selection equals Spark's one-buffer median."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tradeyard.operators import quantiles
from tradeyard.operators.quantiles import exact_median


def _check(spark, rows, **kw):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.median, r.n) for r in exact_median(df, ["g"], "v", **kw).collect()}
    want = {r.g: (r.m, r.n) for r in df.filter(F.col("v").isNotNull()).groupBy("g").agg(
        F.median("v").alias("m"), F.count("*").alias("n")).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][1] == want[g][1]
        assert math.isclose(got[g][0], want[g][0], rel_tol=1e-12, abs_tol=1e-12), (g, got[g], want[g])


def test_selection_matches_median_with_ties_nulls_and_odd_sizes(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(5000)]
    rows += [("wide", rnd.uniform(-1e9, 1e9)) for _ in range(3001)]
    rows += [("one", 3.5), ("two", 1.0), ("two", 2.0), ("same", 4.0), ("same", 4.0), ("same", 4.0)]
    rows += [(None, 1.0), (None, 9.0), ("hot", None)]
    _check(spark, rows, buckets=8)


def test_selection_with_clustered_values(spark):
    rows = [("c", 1e-9 * i) for i in range(2000)] + [("c", 1e6)] * 3
    _check(spark, rows, buckets=4)


def test_values_without_a_range_are_refused(spark):
    with pytest.raises(ValueError, match="finite"):
        exact_median(spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", math.nan)], "g string, v double"), ["g"], "v")


def test_more_values_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "TASK_VALUES", 100)
    rows = [(f"g{k % 7}", float(k)) for k in range(2050)]
    _check(spark, rows)
    found = exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[.*\], 21\b", plan), plan
