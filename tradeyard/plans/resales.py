"""Price change of homes that were sold more than once, the price index that follows from it, and what
homes sold for after a cancelled sale.

The register of sales has no column for the home.  A home is what shares district, complex, lot, building,
storey and private area; a sale with one of these missing cannot be matched and is left out, as is a
cancelled one.  Each sale is compared with the sale of the same home just before it, so a changing mix of
homes does not move the result.  Cancelled sales are looked at only to find the next valid one of their home.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeyard.functions import cleaning as fn
from tradeyard.operators.clean import clean_trade_records
from tradeyard.plans.sql_parts import sql_blank_to_null, sql_cleaned_select
from tradeyard.sources.tables import Tables

HOME: tuple[str, ...] = ("lawd_cd", "apt_name", "jibun", "apt_dong", "floor_no", "exclusive_area")


def home_sales(history: DataFrame) -> DataFrame:
    """Distinct sales of homes that can be told: ``HOME``, ``deal_date``, ``deal_amount`` and ``cancelled``."""
    cleaned = clean_trade_records(history, keep=("lawd_cd", "jibun", "aptDong", "cdealType"))
    return cleaned.select(
        "lawd_cd", "apt_name", fn.blank_to_null("jibun").alias("jibun"), fn.blank_to_null("aptDong").alias("apt_dong"),
        "floor_no", "exclusive_area", "deal_date", "deal_amount", fn.is_cancelled("cdealType").alias("cancelled"),
    ).dropna().distinct()


def repeat_sales_of(history: DataFrame) -> DataFrame:
    """One row per sale that has an earlier one of the same home, with that sale's date and amount.

    Sales of one home are ordered by date, then amount.  Repeated records of a sale count once; they are
    combined before the rows move.  ``change`` is the relative change of the amount, null after an amount of 0.
    """
    sales = home_sales(history).filter(~F.col("cancelled"))
    before = F.lag(F.struct("deal_date", "deal_amount")).over(Window.partitionBy(*HOME).orderBy("deal_date", "deal_amount"))
    change = F.try_divide(F.col("deal_amount"), F.col("_before.deal_amount")) - 1
    return sales.withColumn("_before", before).filter(F.col("_before").isNotNull()).select(
        *HOME, F.col("_before.deal_date").alias("prev_date"), "deal_date",
        F.col("_before.deal_amount").alias("prev_amount"), "deal_amount", change.alias("change"))


def sales_after_cancellation_of(history: DataFrame) -> DataFrame:
    """One row per cancelled sale, with the first valid sale of the same home on that date or later.

    A price that was only reported to be cancelled shows in a next sale far below it.  Equal cancelled records
    are one sale.  Of several valid sales on the next date the cheapest counts.  The date of the cancellation
    plays no part, as a home may be signed again before the first deal is reported as cancelled.  Without a next
    sale its columns are null.
    """
    # from the last date backwards, so that the earliest valid sale so far is a running minimum
    later = Window.partitionBy(*HOME).orderBy(F.desc("deal_date"))
    following = F.min(F.when(~F.col("cancelled"), F.struct("deal_date", "deal_amount"))).over(later)
    change = F.try_divide(F.col("_next.deal_amount"), F.col("deal_amount")) - 1
    return home_sales(history).withColumn("_next", following).filter("cancelled").select(
        *HOME, "deal_date", "deal_amount", F.col("_next.deal_date").alias("next_date"), F.col("_next.deal_amount").alias("next_amount"),
        F.datediff("_next.deal_date", "deal_date").alias("days"), change.alias("change"))


def quarterly_price_index_of(repeat_sales: DataFrame) -> DataFrame:
    """Price index per quarter: 100 in the latest quarter, null where no chain of sales leads to it.

    Least squares over all pairs of sales: the difference of two quarters' logarithmic levels should equal the
    logarithmic change of the price.  All that the solution needs of the pairs is their number and summed change for
    each two quarters, so they are combined to that first.  What one task then solves is bounded by the calendar:
    20 years have 3,160 combinations.
    """
    def quarter(date: str):
        return F.year(date) * 4 + F.quarter(date) - 1

    pairs = repeat_sales.filter((F.col("deal_amount") > 0) & (F.col("prev_amount") > 0)).select(
        quarter("prev_date").alias("earlier"), quarter("deal_date").alias("later"),
        F.log(F.col("deal_amount") / F.col("prev_amount")).alias("change"))
    links = pairs.filter("earlier <> later").groupBy("earlier", "later").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("change").alias("change"))
    return links.groupBy().applyInPandas(index_from_links, "year int, quarter int, index double, pairs bigint")


def index_from_links(links: pd.DataFrame) -> pd.DataFrame:
    """Solve for the quarters' levels from ``earlier``, ``later``, ``pairs`` and the summed ``change``."""
    quarters, at = np.unique(links[["earlier", "later"]].to_numpy(), return_inverse=True)
    earlier, later = at.reshape(-1, 2).T
    weights, moved = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    np.add.at(weights, (earlier, later), links["pairs"])
    np.add.at(moved, later, links["change"])
    np.add.at(moved, earlier, -links["change"])
    weights += weights.T
    linked = np.arange(len(quarters)) == len(quarters) - 1
    while (reached := linked | weights[linked].any(axis=0)).sum() > linked.sum():
        linked = reached
    index = np.full(len(quarters), np.nan)
    index[-1] = 100.0
    free = linked.copy()
    free[-1] = False  # the level of the base quarter is 0
    equations = np.diag(weights.sum(axis=1)) - weights
    index[free] = 100 * np.exp(np.linalg.solve(equations[np.ix_(free, free)], moved[free]))
    return pd.DataFrame({
        "year": quarters // 4, "quarter": quarters % 4 + 1,
        "index": pd.Series(index).astype(object).where(linked, None), "pairs": weights.sum(axis=1).astype("int64")})


# Jobs over a folder of source tables.

def repeat_sales_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price change of the same home between consecutive sales."""
    return repeat_sales_of(Tables(spark, tables_dir).sale_history)


def sales_after_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the home of every cancelled sale sold for next."""
    return sales_after_cancellation_of(Tables(spark, tables_dir).sale_history)


def quarterly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apartment price index per quarter from homes sold more than once."""
    return quarterly_price_index_of(repeat_sales_index(spark, tables_dir))


# DuckDB SQL stating what the jobs return; the tests compare with it.

SALES_AFTER_CANCELLATION_SQL = f"""WITH c AS ({sql_cleaned_select('sale_history', 'lawd_cd, cdealType, jibun AS lot, aptDong AS building,')}),
s AS (SELECT DISTINCT lawd_cd, apt_name, {sql_blank_to_null('lot')} AS jibun, {sql_blank_to_null('building')} AS apt_dong,
             floor_no, exclusive_area, deal_date, deal_amount, coalesce(trim(cdealType, ' '), '') = 'O' AS cancelled
      FROM c),
k AS (SELECT * FROM s WHERE lawd_cd IS NOT NULL AND apt_name IS NOT NULL AND jibun IS NOT NULL AND apt_dong IS NOT NULL
             AND floor_no IS NOT NULL AND exclusive_area IS NOT NULL AND deal_date IS NOT NULL AND deal_amount IS NOT NULL),
n AS (SELECT a.*, b.deal_date AS next_date, b.deal_amount AS next_amount,
             row_number() OVER (PARTITION BY a.lawd_cd, a.apt_name, a.jibun, a.apt_dong, a.floor_no, a.exclusive_area, a.deal_date, a.deal_amount
                                ORDER BY b.deal_date, b.deal_amount) AS place
      FROM k a LEFT JOIN k b ON a.lawd_cd = b.lawd_cd AND a.apt_name = b.apt_name AND a.jibun = b.jibun AND a.apt_dong = b.apt_dong
           AND a.floor_no = b.floor_no AND a.exclusive_area = b.exclusive_area AND NOT b.cancelled AND b.deal_date >= a.deal_date
      WHERE a.cancelled)
SELECT lawd_cd, apt_name, jibun, apt_dong, floor_no, exclusive_area, deal_date, deal_amount, next_date, next_amount,
       CAST(next_date - deal_date AS INTEGER) AS days, CASE WHEN deal_amount <> 0 THEN next_amount / deal_amount - 1 END AS change
FROM n WHERE place = 1"""

REPEAT_SALES_SQL = f"""WITH c AS ({sql_cleaned_select('sale_history', 'lawd_cd, cdealType, jibun AS lot, aptDong AS building,')}),
s AS (SELECT DISTINCT lawd_cd, apt_name, {sql_blank_to_null('lot')} AS jibun, {sql_blank_to_null('building')} AS apt_dong,
             floor_no, exclusive_area, deal_date, deal_amount
      FROM c WHERE coalesce(trim(cdealType, ' '), '') <> 'O'),
k AS (SELECT * FROM s WHERE lawd_cd IS NOT NULL AND apt_name IS NOT NULL AND jibun IS NOT NULL AND apt_dong IS NOT NULL
             AND floor_no IS NOT NULL AND exclusive_area IS NOT NULL AND deal_date IS NOT NULL AND deal_amount IS NOT NULL),
p AS (SELECT *, lag(deal_date) OVER w AS prev_date, lag(deal_amount) OVER w AS prev_amount FROM k
      WINDOW w AS (PARTITION BY lawd_cd, apt_name, jibun, apt_dong, floor_no, exclusive_area ORDER BY deal_date, deal_amount))
SELECT lawd_cd, apt_name, jibun, apt_dong, floor_no, exclusive_area, prev_date, deal_date, prev_amount, deal_amount,
       CASE WHEN prev_amount <> 0 THEN deal_amount / prev_amount - 1 END AS change
FROM p WHERE prev_date IS NOT NULL"""
