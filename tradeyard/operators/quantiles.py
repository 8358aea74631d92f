"""Exact median per group without gathering a group on one task.

One district-month may hold a large share of all rows.  Rows are therefore counted by group and value, and
the counted values are sorted into ranges that may cut a group anywhere.  The number of rows in each part of a
group tells which part holds the wanted rank, and only that part is searched.  The number of passes is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tradeyard.sources.workspace import new_location

_G = "_group"
#: Counted values that a task sorts, on average; with more of them there are more tasks.
TASK_VALUES = 500_000


def exact_median(df: DataFrame, keys: Sequence[str], value: str, buckets: int | None = None) -> DataFrame:
    """``keys`` plus ``median`` (the middle value, or the mean of the two middle values) and ``n``.

    Null ``value`` rows are ignored; a null key is a group of its own.  Values must be finite.  ``buckets`` is the
    number of ranges, by default the session's number of shuffle partitions.
    """
    spark, location = df.sparkSession, new_location(df.sparkSession, "median-values")
    v = F.col("_v")
    rows = df.select(F.struct(*keys).alias(_G), F.col(value).cast("double").alias("_v")).filter(v.isNotNull())
    counted = rows.groupBy(_G, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranges = counted.repartitionByRange(*([buckets] if buckets else []), _G, "_v")
    seen = Observation()
    (ranges.select("*", F.spark_partition_id().alias("_part"))
     .observe(seen, F.count(F.lit(1)).alias("values"), F.count_if(F.isnan(v) | (F.abs(v) == float("inf"))).alias("infinite"))
     .write.parquet(location))
    if seen.get["infinite"]:
        raise ValueError("a median needs finite values")
    values = spark.read.parquet(location)
    tasks = seen.get["values"] // TASK_VALUES + 1

    group, part = Window.partitionBy(_G), Window.partitionBy(_G, "_part", "rank").orderBy("_v")
    parts = values.groupBy(_G, "_part").agg(F.sum("_c").alias("held")).select(
        _G, "_part", "held", F.sum("held").over(group).alias("n"),
        (F.sum("held").over(group.orderBy("_part")) - F.col("held")).alias("before"))
    middle = F.array_distinct(F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)))
    wanted = parts.withColumn("rank", F.explode(F.transform(middle, lambda m: m - F.col("before")))).filter("rank >= 0 AND rank < held")
    reached = values.repartition(tasks, _G, "_part").join(wanted.select(_G, "_part", "n", "rank"), [_G, "_part"]).withColumn("reached", F.sum("_c").over(part))
    hit = reached.filter((F.col("reached") > F.col("rank")) & (F.col("reached") - F.col("_c") <= F.col("rank")))
    return hit.groupBy(_G).agg(F.sum(v / 2).alias("half"), F.count(F.lit(1)).alias("ranks"), F.any_value("n").alias("n")).select(
        *[F.col(f"{_G}.{k}").alias(k) for k in keys], (F.col("half") * 2 / F.col("ranks")).alias("median"), "n")
