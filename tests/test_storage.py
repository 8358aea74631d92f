"""Compaction, catalog registration and month clearing on the curated table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradeyard.plans import storage
from tradeyard.plans.curate import curated_table_path, landed_batches
from tradeyard.sources import curated as sink
from tradeyard.sources.tables import Tables
from tradeyard.sources.workspace import new_location


def files_per_partition(root: str) -> dict[str, int]:
    out = {}
    for dirpath, _, files in os.walk(root):
        parts = [f for f in files if f.endswith(".parquet")]
        if parts:
            out[os.path.relpath(dirpath, root)] = len(parts)
    return out


def test_compaction_never_adds_files_or_partitions(spark, sf01_dir):
    loc = new_location(spark, "compact-test")
    small = f"{loc}/small"
    (sink.read_curated(spark, curated_table_path(spark, sf01_dir)).repartition(12, F.rand(seed=3))
     .write.partitionBy(*sink.PARTITIONS).parquet(small))
    target = sink.compact(spark, small, f"{loc}/big")
    before, after = files_per_partition(small), files_per_partition(target)
    assert before.keys() == after.keys()
    assert all(after[p] <= before[p] for p in before)
    assert sum(after.values()) < sum(before.values())
    a, b = sink.read_curated(spark, small), sink.read_curated(spark, target)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_reload_without_clear_fails_and_keeps_the_month(spark, sf01_dir):
    t = Tables(spark, sf01_dir)
    path = new_location(spark, "cleared")
    sink.write_partitioned(sink.read_curated(spark, curated_table_path(spark, sf01_dir)), path, sink.PARTITIONS)
    name = storage.register_curated(spark, path)
    before = spark.table(name).filter("year = 2025 AND month = 5").count()
    empty = landed_batches(t.landings, t.trade_items, ["202505"]).filter(F.lit(False))
    with pytest.raises(RuntimeError, match="202505"):
        storage.reload_month(spark, name, path, empty, "202505")
    assert spark.table(name).filter("year = 2025 AND month = 5").count() == before > 0
    storage.reload_month(spark, name, path, empty, "202505", clear=True)
    assert spark.table(name).filter("year = 2025 AND month = 5").count() == 0
    assert spark.table(name).filter("year = 2025 AND month = 4").count() > 0
    again = storage.register_curated(spark, path)
    assert spark.table(again).filter("year = 2025 AND month = 5").count() == 0


def test_registered_table_lists_every_partition(spark, sf01_dir):
    path = curated_table_path(spark, sf01_dir)
    name = storage.register_curated(spark, path)
    listed = {(r.year, r.month) for r in spark.sql(f"SELECT DISTINCT year, month FROM {name}").collect()}
    on_disk = {(r.year, r.month) for r in sink.read_curated(spark, path).select("year", "month").distinct().collect()}
    assert listed == on_disk and len(listed) > 12
