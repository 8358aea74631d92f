"""Market indicators from raw record fields that the curated table does not keep.

The reports by month run over the records of the current landing of every unit, grouped by month batch,
as partial aggregates.  The age of buildings covers every month of the curated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.functions import cleaning as fn
from tradeyard.operators.clean import clean_trade_records
from tradeyard.operators.current import current_items
from tradeyard.plans.curate import current_documents, document_records
from tradeyard.plans.quality import CANCELLED_TRADES_SQL, cancelled_trades_of
from tradeyard.plans.sql_parts import (
    CLEANED12, CURATED9, CURRENT_ITEMS_CTE, raw_doc_records_cte, sql_blank_to_null, sql_cleaned_select, sql_date, sql_int,
)
from tradeyard.schema import CURATED_COLUMNS
from tradeyard.sources.curated import in_months
from tradeyard.sources.tables import Tables

# Deal-type labels the API writes in dealingGbn: a brokered deal and a direct deal.
BROKERED, DIRECT = "중개거래", "직거래"


def deal_type_share_by_month_of(landings: DataFrame, items: DataFrame) -> DataFrame:
    """Per month batch: brokered, direct and unlabelled records, and the direct share of labelled ones."""
    kind = fn.blank_to_null("dealingGbn")
    out = current_items(landings, items).groupBy("deal_ymd").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kind == BROKERED).alias("brokered"),
        F.count_if(kind == DIRECT).alias("direct"),
    )
    labelled = F.col("brokered") + F.col("direct")
    return out.select(
        "deal_ymd", "rows", "brokered", "direct", (F.col("rows") - labelled).alias("unlabelled"),
        F.when(labelled > 0, F.col("direct") / labelled).alias("direct_share"),
    )


def registration_lag_by_month_of(landings: DataFrame, items: DataFrame) -> DataFrame:
    """Per month batch: distinct trades with a registration date, and days from contract to registration.

    Trades are the distinct cleaned rows of the batch together with their registration date; the lag
    is counted only when both dates are valid.
    """
    raw = current_items(landings, items)
    cleaned = clean_trade_records(raw, keep=("deal_ymd", "rgstDate"))
    trades = cleaned.select("deal_ymd", *[c for c in cleaned.columns if c not in ("deal_ymd", "rgstDate")],
                            fn.short_date("rgstDate").alias("registered_on")).distinct()
    lag = F.datediff("registered_on", "deal_date")
    timed = F.col("registered_on").isNotNull() & F.col("deal_date").isNotNull()
    return trades.groupBy("deal_ymd").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(timed).alias("registered"),
        F.avg(F.when(timed, lag)).alias("avg_lag_days"),
        F.max(F.when(timed, lag)).alias("max_lag_days"),
    )


def cancellation_lag_by_month_of(landings: DataFrame, items: DataFrame) -> DataFrame:
    """Per month batch: cancelled trades with both dates, and mean and median days from contract to cancellation.

    Trades are counted by their number of days first, so the exact median needs one short list a month.
    """
    lag = F.datediff("cancel_date", "deal_date").alias("days")
    timed = cancelled_trades_of(landings, items).dropna(subset=["deal_date", "cancel_date"])
    counted = timed.groupBy("deal_ymd", lag).agg(F.count(F.lit(1)).alias("trades"))
    return counted.groupBy("deal_ymd").agg(
        F.sum("trades").alias("cancelled"),
        (F.sum(F.col("days") * F.col("trades")) / F.sum("trades")).alias("avg_days"),
        F.percentile("days", 0.5, F.col("trades")).alias("median_days"),
    )


def building_age_at_sale_of(docs: DataFrame, landings: DataFrame, items: DataFrame) -> DataFrame:
    """Per district and year: sales with a known year of construction, and the mean age of their buildings.

    Only records dated in their batch's month count, as in the curated table, and repeated ones count once.  Homes
    sold before completion have a negative age.
    """
    built = fn.parse_int("buildYear").alias("build_year")

    def sales(records: DataFrame) -> DataFrame:
        cleaned = clean_trade_records(records, keep=("deal_ymd", "buildYear"))
        return cleaned.filter(in_months([], "deal_ymd")).select(*CURATED_COLUMNS, built).dropna(subset=["build_year"])

    every = sales(document_records(current_documents(docs))).union(sales(current_items(landings, items))).distinct()
    return every.groupBy("sgg_code", "year").agg(
        F.count(F.lit(1)).alias("sales"), F.avg(F.col("year") - F.col("build_year")).alias("avg_age"))


def deal_type_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of direct (unbrokered) deals per month batch of the current landed zone."""
    t = Tables(spark, tables_dir)
    return deal_type_share_by_month_of(t.landings, t.trade_items)


def registration_lag_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from contract to registration per month batch of the current landed zone."""
    t = Tables(spark, tables_dir)
    return registration_lag_by_month_of(t.landings, t.trade_items)


def cancellation_lag_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from contract to cancellation per month batch of the current landed zone."""
    t = Tables(spark, tables_dir)
    return cancellation_lag_by_month_of(t.landings, t.trade_items)


def building_age_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average age of buildings when their homes were sold, per district and year."""
    t = Tables(spark, tables_dir)
    return building_age_at_sale_of(t.raw_docs, t.landings, t.trade_items)


# DuckDB SQL stating what the reports above return; the tests compare with it.

CANCELLATION_LAG_BY_MONTH_SQL = f"""WITH cancelled_trades AS ({CANCELLED_TRADES_SQL})
SELECT deal_ymd, count(*) AS cancelled, avg(cancel_date - deal_date) AS avg_days,
       CAST(median(cancel_date - deal_date) AS DOUBLE) AS median_days
FROM cancelled_trades WHERE deal_date IS NOT NULL AND cancel_date IS NOT NULL GROUP BY deal_ymd"""

BUILDING_AGE_AT_SALE_SQL = f"""WITH {CURRENT_ITEMS_CTE},
{raw_doc_records_cte()},
c AS ({sql_cleaned_select('cur_items', 'deal_ymd, buildYear,')} UNION ALL {sql_cleaned_select('doc_records', 'deal_ymd, buildYear,')}),
s AS (SELECT DISTINCT {CURATED9}, {sql_int('buildYear')} AS build_year FROM c
      WHERE deal_date IS NOT NULL AND strftime(deal_date, '%Y%m') = deal_ymd)
SELECT sgg_code, year, count(*) AS sales, avg(year - build_year) AS avg_age
FROM s WHERE build_year IS NOT NULL GROUP BY sgg_code, year"""

DEAL_TYPE_SHARE_BY_MONTH_SQL = f"""WITH {CURRENT_ITEMS_CTE}
SELECT deal_ymd, count(*) AS rows,
       count(*) FILTER (WHERE {sql_blank_to_null('dealingGbn')} = '{BROKERED}') AS brokered,
       count(*) FILTER (WHERE {sql_blank_to_null('dealingGbn')} = '{DIRECT}') AS direct,
       count(*) - count(*) FILTER (WHERE {sql_blank_to_null('dealingGbn')} IN ('{BROKERED}', '{DIRECT}')) AS unlabelled,
       CASE WHEN count(*) FILTER (WHERE {sql_blank_to_null('dealingGbn')} IN ('{BROKERED}', '{DIRECT}')) > 0
            THEN count(*) FILTER (WHERE {sql_blank_to_null('dealingGbn')} = '{DIRECT}')
                 / count(*) FILTER (WHERE {sql_blank_to_null('dealingGbn')} IN ('{BROKERED}', '{DIRECT}')) END
            AS direct_share
FROM cur_items GROUP BY deal_ymd"""

_REG = sql_date("2000 + CAST(substr(rgstDate, 1, 2) AS INTEGER)", "CAST(substr(rgstDate, 4, 2) AS INTEGER)",
                "CAST(substr(rgstDate, 7, 2) AS INTEGER)")

REGISTRATION_LAG_BY_MONTH_SQL = f"""WITH {CURRENT_ITEMS_CTE},
c AS ({sql_cleaned_select('cur_items', 'deal_ymd, rgstDate,')}),
t AS (SELECT DISTINCT deal_ymd, {CLEANED12},
             CASE WHEN regexp_full_match(rgstDate, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}') THEN {_REG} END
             AS registered_on
      FROM c)
SELECT deal_ymd, count(*) AS trades,
       count(*) FILTER (WHERE registered_on IS NOT NULL AND deal_date IS NOT NULL) AS registered,
       avg(CASE WHEN registered_on IS NOT NULL AND deal_date IS NOT NULL THEN registered_on - deal_date END)
           AS avg_lag_days,
       CAST(max(CASE WHEN registered_on IS NOT NULL AND deal_date IS NOT NULL THEN registered_on - deal_date END)
           AS INTEGER) AS max_lag_days
FROM t GROUP BY deal_ymd"""
