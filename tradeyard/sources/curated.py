"""The curated table: Snappy Parquet partitioned by ``year`` and ``month``.

Publishing replaces the partitions of the months it covers, those left without rows included, and no
others.  The jobs pass it only rows dated inside the months they were asked to publish (the month
guard); other rows go to a side dataset keyed by ``deal_ymd``, so a stray row can never replace
another month.  Overwriting plain Parquet is not atomic on object stores and assumes one writer per
month at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeyard.schema import CURATED_COLUMNS, CURATED_SCHEMA

PARTITIONS: tuple[str, str] = ("year", "month")


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` as Snappy Parquet partitioned by ``partition_by``.

    Only the partitions present in ``df`` are replaced; every other partition is left alone.  A
    ``rebalance`` hint on the partition columns lets AQE size the write tasks: a
    month of one district is not split into many tiny files, and a huge month is split across tasks.
    """
    missing = [c for c in partition_by if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns not in the rows: {missing}")
    if not partition_by:
        raise ValueError("at least one partition column is required")
    writer = (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*partition_by)
    )
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a partitioned Parquet location with a declared schema (partition columns included)."""
    return spark.read.schema(schema_ddl).parquet(path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated table with its declared schema; ``year``/``month`` filters prune partitions."""
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*CURATED_COLUMNS)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], covered: Sequence[tuple],
                       source: DataFrame | None = None) -> None:
    """Write ``df`` so that every ``covered`` partition holds its rows and nothing else.

    ``covered`` lists partition values in the order of ``partition_by``.  A dynamic overwrite leaves
    alone the partitions for which it has no rows, so covered ones among them are emptied afterwards.  ``source``
    can be given when it has rows in the same partitions as ``df`` and is cheaper to look through.
    """
    write_partitioned(df, path, partition_by)
    present = {tuple(row) for row in (source or df).select(*partition_by).distinct().collect()}
    without_rows = [values for values in covered if values not in present]
    if not without_rows:
        return
    spark, name = df.sparkSession, f"emptied_{uuid.uuid4().hex}"
    create_table(spark, name, df.schema, path, partition_by)
    try:
        stored = {row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        for values in without_rows:
            if "/".join(f"{c}={v}" for c, v in zip(partition_by, values, strict=True)) in stored:
                empty_partition(spark, name, dict(zip(partition_by, values, strict=True)))
    finally:
        spark.sql(f"DROP TABLE {name}")


def month_partitions(months: Sequence[str]) -> list[tuple[int, int]]:
    """The ``year, month`` partition values of months given as yyyyMM."""
    return [(int(m[:4]), int(m[4:])) for m in months]


def in_months(months: Sequence[str], ymd_col: str | None = None):
    """Condition: the row's ``(year, month)`` is one of ``months`` (or its own ``ymd_col`` month)."""
    plain = F.when(F.col("year") >= 1000, (F.col("year") * 100 + F.col("month")).cast("string"))  # formatting is slow
    ym = plain.otherwise(F.format_string("%04d%02d", F.col("year"), F.col("month")))
    if ymd_col is not None:
        return F.coalesce(ym == F.col(ymd_col), F.lit(False))
    return F.coalesce(ym.isin(list(months)), F.lit(False))


def compact(spark: SparkSession, path: str, target: str, target_file_bytes: int = 512 * 1024 * 1024) -> str:
    """Rewrite every ``year``/``month`` partition of the curated table at ``path`` into ``target``.

    Each partition is given ``min(files now, ceil(bytes / target_file_bytes))`` output files, so no
    partition ends with more files than before and a large month is still spread over several tasks.
    The per-partition plan has one row per month -- its size is bounded by the number of months, not by
    the data -- and is broadcast.  Rows are assigned to files by a hash of their columns.  The original
    location belongs to the caller and is left in place; point readers or the catalog at ``target``.
    """
    df = read_curated(spark, path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")
    )
    files = df.select(*PARTITIONS, "_file", "_size").distinct()
    plan = files.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("_files"), F.sum("_size").alias("_bytes")
    )
    n_out = F.least(F.col("_files"), F.greatest(F.lit(1), F.ceil(F.col("_bytes") / F.lit(target_file_bytes))))
    plan = plan.select(*PARTITIONS, n_out.cast("int").alias("_n"))
    salted = df.drop("_file", "_size").join(F.broadcast(plan), list(PARTITIONS), "inner")
    salted = salted.withColumn("_slot", F.pmod(F.xxhash64(*CURATED_COLUMNS), F.col("_n")))
    (
        salted.repartition(*PARTITIONS, "_slot")
        .select(*CURATED_COLUMNS)
        .write.mode("errorifexists")
        .option("compression", "snappy")
        .partitionBy(*PARTITIONS)
        .parquet(target)
    )
    return target


def create_table(spark: SparkSession, name: str, schema: StructType, path: str, partition_by: Sequence[str]) -> None:
    """Create an external catalog table over a partitioned location and register its partitions."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Create, or create anew, the catalog table over the curated location."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    create_table(spark, name, CURATED_SCHEMA, path, PARTITIONS)


def refresh_table(spark: SparkSession, name: str, path: str) -> None:
    """Show SQL users what was published: new partitions appear in the table and emptied ones go."""
    if spark.catalog.tableExists(name):
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        spark.catalog.refreshTable(name)
    else:
        create_table(spark, name, CURATED_SCHEMA, path, PARTITIONS)


def empty_partition(spark: SparkSession, name: str, values: dict[str, int | str]) -> None:
    """Overwrite one partition of a catalog table with no rows: it leaves both the table and its location."""
    spec = ", ".join(f"`{c}` = {v!r}" for c, v in values.items())
    fields = [f for f in spark.table(name).schema.fields if f.name not in values]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
    spark.sql(f"INSERT OVERWRITE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")
