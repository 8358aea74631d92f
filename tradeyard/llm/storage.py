"""Reading the corpus tables and cutting long plans at tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard.sources.tables import table_path
from tradeyard.sources.workspace import new_location


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation, and Spark knows the
    table's real size when it decides whether a join may broadcast it.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
