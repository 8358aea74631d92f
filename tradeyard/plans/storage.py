"""Storage jobs: land raw documents, publish and rewrite the curated table, expose it to SQL.

Every job writes under a new location in the session's checkpoint folder, then reads back what it
wrote, so the result shows what a reader of the storage would see.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.functions.cleaning import parse_int
from tradeyard.operators.clean import clean_trade_records, dedup_rows
from tradeyard.operators.current import UNIT, current_landings, earliest_landings, items_of
from tradeyard.operators.nested import parse_documents
from tradeyard.plans.curate import (
    curated_table,
    curated_table_path,
    guarded,
    landed_batches,
    month_range,
    publish,
)
from tradeyard.plans.sql_parts import (
    CLEANED12,
    CURATED9,
    CURRENT_ITEMS_CTE,
    curated_history_cte,
    sql_cleaned_select,
    sql_int,
)
from tradeyard.schema import RECORD_FIELDS
from tradeyard.sources import curated as sink
from tradeyard.sources import raw_zone
from tradeyard.sources.tables import Tables
from tradeyard.sources.workspace import new_location


def _canonical(record) -> F.Column:
    """A record map as canonical JSON text: keys sorted, so equal records compare equal."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(record))))


def land_current_units(spark: SparkSession, landings: DataFrame, items: DataFrame, months: Sequence[str],
                       root: str) -> DataFrame:
    """Write the current landing of every unit of ``months`` as one raw JSON document per unit.

    Returns the written records, one row per record: unit columns and ``record`` (a string map with
    the non-null fields).
    """
    cur = current_landings(landings.filter(F.col("deal_ymd").isin(list(months))))
    cur = cur.join(landings.select("landing_id", "total_count", "num_of_rows"), "landing_id")
    recs = items_of(cur, items).select(
        *UNIT, "page_no",
        F.xxhash64(*RECORD_FIELDS).alias("item_no"),
        F.map_filter(raw_zone.record_map(RECORD_FIELDS), lambda k, v: v.isNotNull()).alias("record"),
    )
    units = cur.select(*UNIT, parse_int("total_count").alias("total_count"),
                       parse_int("num_of_rows").alias("page_size"))
    raw_zone.write_documents(raw_zone.unit_documents(units, recs), root)
    return recs


def land_raw_documents_of(spark: SparkSession, landings: DataFrame, items: DataFrame, months: Sequence[str],
                          root: str) -> DataFrame:
    """Land the current units of ``months`` and verify the zone read back.

    One row per unit: ``total_count`` of the document, ``records`` read back and ``fields_kept``, true
    when the unit's records read back equal the landed ones as a multiset (every non-null value
    unchanged, nulls absent).  The check is one aggregate keyed by (unit, record).
    """
    written = land_current_units(spark, landings, items, months, root)
    back = parse_documents(raw_zone.read_documents(spark, root, months))
    back_recs = back.select(*UNIT, F.explode("records").alias("record"))
    signed = written.select(*UNIT, _canonical("record").alias("k"), F.lit(1).alias("s")).unionByName(
        back_recs.select(*UNIT, _canonical("record").alias("k"), F.lit(-1).alias("s")))
    diff = signed.groupBy(*UNIT, "k").agg(F.sum("s").alias("d")).groupBy(*UNIT).agg(
        F.count_if(F.col("d") != 0).alias("mismatch"))
    units = back.select(*UNIT, F.col("total_count").cast("int"), F.col("item_count").cast("int").alias("records"))
    out = units.join(diff, list(UNIT), "left")
    return out.select(*UNIT, "total_count", "records",
                      (F.coalesce(F.col("mismatch"), F.lit(0)) == 0).alias("fields_kept"))


def first_landing_batches(landings: DataFrame, items: DataFrame) -> DataFrame:
    """Month batches built from each unit's earliest landing instead of its current one."""
    cleaned = clean_trade_records(items_of(earliest_landings(landings), items),
                                  keep=("landing_id", "page_no", *UNIT))
    return dedup_rows(cleaned)


def write_partitioned_parquet_of(spark: SparkSession, rows: DataFrame, path: str,
                                 partition_by: Sequence[str]) -> DataFrame:
    """Write rows partitioned by the caller's columns and read them back with the same types."""
    sink.write_partitioned(rows, path, partition_by)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return spark.read.schema(ddl).parquet(path).select(*rows.columns)


def register_curated(spark: SparkSession, path: str, name: str | None = None) -> str:
    """Register the curated location as an external catalog table; returns the table name."""
    name = name or f"curated_{uuid.uuid4().hex[:8]}"
    sink.register_table(spark, name, path)
    return name


def reload_month(spark: SparkSession, table: str, path: str, batches: DataFrame, month: str,
                 clear: bool = False) -> None:
    """Reload one month of a registered curated table from ``batches``.

    A reload that yields no rows for the month fails and leaves the table unchanged, unless ``clear``
    is set, in which case the month is removed from the table and its location.
    """
    rows = guarded(batches.filter(F.col("deal_ymd") == month))
    if rows.limit(1).count() == 0:
        if not clear:
            raise RuntimeError(f"reload of {month} yielded no rows; pass clear=True to remove the month")
        sink.empty_partition(spark, table, {"year": int(month[:4]), "month": int(month[4:])})
        return
    sink.write_partitioned(rows, path, sink.PARTITIONS)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (year={int(month[:4])}, month={int(month[4:])})")


# Jobs over a folder of source tables.

def land_raw_documents(spark: SparkSession, tables_dir: str, first: str = "202501",
                       last: str = "202503") -> DataFrame:
    """Land the current units of a month range as raw JSON documents and check the zone read back."""
    t = Tables(spark, tables_dir)
    return land_raw_documents_of(spark, t.landings, t.trade_items, month_range(first, last),
                                 new_location(spark, "raw"))


def publish_month_partitions(spark: SparkSession, tables_dir: str, month: str = "202505") -> DataFrame:
    """Publish every landed month from first landings, then republish one month from current ones.

    The second write replaces only that month's partition; the table read back shows it.
    """
    t = Tables(spark, tables_dir)
    out = new_location(spark, "curated")
    first = first_landing_batches(t.landings, t.trade_items)
    months = [r.deal_ymd for r in first.select("deal_ymd").distinct().collect()]
    publish(spark, first, f"{out}/table", f"{out}/set_aside", months, allow_clear=True)
    publish(spark, landed_batches(t.landings, t.trade_items, [month]), f"{out}/table", f"{out}/set_aside",
            [month])
    return sink.read_curated(spark, f"{out}/table")


def write_partitioned_parquet(spark: SparkSession, tables_dir: str,
                              partition_by: Sequence[str] = ("deal_year", "deal_month")) -> DataFrame:
    """Cleaned records written partitioned by the given columns and read back unchanged."""
    rows = clean_trade_records(Tables(spark, tables_dir).trade_items)
    return write_partitioned_parquet_of(spark, rows, new_location(spark, "partitioned"), partition_by)


def register_curated_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the curated table in the catalog and list its partitions through SQL."""
    name = register_curated(spark, curated_table_path(spark, tables_dir))
    return spark.sql(
        f"SELECT year, month, count(*) AS rows, CAST(sum(deal_amount) AS BIGINT) AS amount_total "
        f"FROM {name} GROUP BY year, month")


def clear_month(spark: SparkSession, tables_dir: str, month: str = "202505") -> DataFrame:
    """Remove one month from a copy of the curated table on explicit request, files included; read back.

    The table lies in months already, so the copy is written as it is read, without a shuffle.
    """
    t = Tables(spark, tables_dir)
    path = new_location(spark, "curated-copy")
    curated_table(spark, tables_dir).write.partitionBy(*sink.PARTITIONS).parquet(path)
    name = register_curated(spark, path)
    empty = landed_batches(t.landings, t.trade_items, [month]).filter(F.lit(False))
    reload_month(spark, name, path, empty, month, clear=True)
    return spark.table(name).select(*sink.CURATED_COLUMNS)


# DuckDB SQL stating what the jobs above return; the tests compare with it.

LAND_RAW_DOCUMENTS_SQL = f"""WITH {CURRENT_ITEMS_CTE},
units AS (SELECT c.deal_ymd, c.lawd_cd, l.total_count FROM cur_landing c JOIN landings l USING (landing_id)
          WHERE c.deal_ymd BETWEEN '202501' AND '202503'),
n AS (SELECT deal_ymd, lawd_cd, count(*) AS records FROM cur_items GROUP BY ALL)
SELECT u.deal_ymd, u.lawd_cd, {sql_int('u.total_count')} AS total_count,
       CAST(coalesce(n.records, 0) AS INTEGER) AS records, TRUE AS fields_kept
FROM units u LEFT JOIN n USING (deal_ymd, lawd_cd)"""

PUBLISH_MONTH_PARTITIONS_SQL = f"""WITH {CURRENT_ITEMS_CTE},
first_landing AS (
    SELECT landing_id, deal_ymd, lawd_cd FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_ymd, lawd_cd ORDER BY landed_at, landing_id) AS rn
        FROM landings) WHERE rn = 1),
first_items AS (SELECT f.deal_ymd, t.* FROM trade_items t JOIN first_landing f USING (landing_id)),
a AS (SELECT DISTINCT deal_ymd, {CLEANED12} FROM ({sql_cleaned_select('first_items', 'deal_ymd,')})),
b AS (SELECT DISTINCT deal_ymd, {CLEANED12} FROM ({sql_cleaned_select("(SELECT * FROM cur_items WHERE deal_ymd = '202505')", 'deal_ymd,')})),
pa AS (SELECT {CURATED9} FROM a WHERE strftime(deal_date, '%Y%m') = deal_ymd),
pb AS (SELECT {CURATED9} FROM b WHERE strftime(deal_date, '%Y%m') = deal_ymd)
SELECT * FROM pa WHERE NOT (year = 2025 AND month = 5)
UNION ALL SELECT * FROM pb"""

REGISTER_CURATED_TABLE_SQL = f"""WITH {curated_history_cte()}
SELECT year, month, count(*) AS rows, CAST(sum(deal_amount) AS BIGINT) AS amount_total FROM curated GROUP BY ALL"""

CLEAR_MONTH_SQL = f"""WITH {curated_history_cte()}
SELECT * FROM curated WHERE NOT (year = 2025 AND month = 5)"""

