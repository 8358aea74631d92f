"""Field-level cleaning jobs over the landed trade records.

Each job reads ``trade_items`` and applies one cleaning step (or all of them), keeping one output
row per input row with ``landing_id`` and ``page_no``.  They are projections of the scan: no shuffle.
``dedup_rows`` adds the one shuffle of curation, an aggregate that runs partial before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard.operators import clean
from tradeyard.operators.current import current_cleaned
from tradeyard.plans.sql_parts import (
    CLEANED12,
    CURRENT_ITEMS_CTE,
    sql_amount,
    sql_blank_to_null,
    sql_cleaned_select,
    sql_date,
    sql_decimal,
    sql_int,
)
from tradeyard.sources.tables import Tables


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine curated raw fields renamed, numeric ones cast, before any cleaning."""
    return clean.typed_projection(Tables(spark, tables_dir).trade_items)


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outer spaces stripped from the four text fields."""
    return clean.trim_strings(Tables(spark, tables_dir).trade_items)


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four text fields trimmed, with empty strings turned into nulls."""
    return clean.blank_to_null(Tables(spark, tables_dir).trade_items)


def parse_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price text with thousands commas parsed into an int."""
    return clean.parse_amount(Tables(spark, tables_dir).trade_items)


def derive_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract date from its three parts, then its year and month."""
    return clean.derive_date_parts(Tables(spark, tables_dir).trade_items)


def clean_trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All field cleaning applied to every raw record."""
    return clean.clean_trade_records(Tables(spark, tables_dir).trade_items)


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned rows within each month batch of the current landings, with their counts."""
    t = Tables(spark, tables_dir)
    return clean.dedup_rows(current_cleaned(t.landings, t.trade_items), count_as="rows")


# DuckDB SQL stating what the jobs above return; the tests compare with it.

TYPED_PROJECTION_SQL = f"""
SELECT landing_id, page_no, {sql_int('dealYear')} AS deal_year, {sql_int('dealMonth')} AS deal_month,
       {sql_int('dealDay')} AS deal_day, aptNm AS apt_name, dealAmount AS deal_amount,
       {sql_decimal('excluUseAr')} AS exclusive_area, {sql_int('floor')} AS floor_no,
       sggCd AS sgg_code, umdNm AS umd_name
FROM trade_items"""

TRIM_STRINGS_SQL = """
SELECT landing_id, page_no, trim(aptNm, ' ') AS apt_name, trim(dealAmount, ' ') AS deal_amount,
       trim(sggCd, ' ') AS sgg_code, trim(umdNm, ' ') AS umd_name
FROM trade_items"""

BLANK_TO_NULL_SQL = f"""
SELECT landing_id, page_no, {sql_blank_to_null('aptNm')} AS apt_name,
       {sql_blank_to_null('dealAmount')} AS deal_amount, {sql_blank_to_null('sggCd')} AS sgg_code,
       {sql_blank_to_null('umdNm')} AS umd_name
FROM trade_items"""

PARSE_AMOUNT_SQL = f"SELECT landing_id, page_no, {sql_amount('dealAmount')} AS deal_amount FROM trade_items"

DERIVE_DATE_PARTS_SQL = f"""
SELECT landing_id, page_no, d AS deal_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM (SELECT *, {sql_date(sql_int('dealYear'), sql_int('dealMonth'), sql_int('dealDay'))} AS d FROM trade_items)"""

CLEAN_TRADE_RECORDS_SQL = sql_cleaned_select("trade_items", "landing_id, page_no,")

DEDUP_ROWS_SQL = f"""WITH {CURRENT_ITEMS_CTE},
c AS ({sql_cleaned_select('cur_items', 'deal_ymd,')})
SELECT deal_ymd, {CLEANED12}, count(*) AS rows FROM c GROUP BY ALL"""

