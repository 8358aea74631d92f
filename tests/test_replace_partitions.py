from __future__ import annotations

from pyspark.sql import functions as F

from tradeyard.sources.curated import replace_partitions


def test_rows_are_computed_once_when_their_partitions_are_known(spark, tmp_path):
    path, source = str(tmp_path / "sums"), spark.range(40).select((F.col("id") % 4).cast("int").alias("part"), "id")
    computed = spark.sparkContext.accumulator(0)

    def count(part: int) -> int:
        computed.add(1)
        return part

    def sums(rows):
        return rows.groupBy("part").agg(F.sum("id").alias("total")).select("total", F.udf(count, "int")("part").alias("part"))

    replace_partitions(sums(source), path, ["part"], [(n,) for n in range(4)], source=source)
    assert computed.value == 4
    some = source.filter("part <> 2")
    replace_partitions(sums(some), path, ["part"], [(n,) for n in range(4)], source=some)
    assert {r.part for r in spark.read.parquet(path).collect()} == {0, 1, 3}
