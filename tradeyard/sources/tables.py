"""Readers for the feed's source tables, stored as Parquet under one folder.

``regions`` lists districts, ``landings`` and ``trade_items`` are the landed raw zone in flattened
form, ``raw_docs`` holds older raw JSON documents as text, ``fetch_pages`` records every HTTP
attempt of the fetch runs and ``sale_history`` is a bulk register of sales over many years.  Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES: tuple[str, ...] = ("regions", "landings", "trade_items", "raw_docs", "fetch_pages", "sale_history")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
