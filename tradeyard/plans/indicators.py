"""Indicators over the curated table: sales volumes, prices and rankings by district and month.

Each ``*_of`` function takes the curated table as a DataFrame -- in production, ``read_curated`` over
the published location, where ``year``/``month`` filters prune partitions -- and returns a small
aggregate.  Aggregates run partial before the shuffle, so a hot district or complex is combined on
the map side and never gathered whole on one task; windows run over the aggregated rows only.

The job functions at the bottom read the curated table of a folder of source tables, which is
rebuilt once per application and set of source files (``curate.curated_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeyard.operators.quantiles import exact_median
from tradeyard.plans.curate import curated_table
from tradeyard.plans.sql_parts import curated_history_cte
from tradeyard.sources.tables import Tables

DISTRICT_MONTH: tuple[str, str, str] = ("sgg_code", "year", "month")


def _amount_total():
    return F.sum(F.col("deal_amount").cast("bigint"))


def _ppm2():
    """Price per square metre of private area, in 10,000 won per m²."""
    return F.col("deal_amount") / F.col("exclusive_area")


def _priced_with_area(curated: DataFrame) -> DataFrame:
    return curated.filter(F.col("deal_amount").isNotNull() & (F.col("exclusive_area") > 0))


def district_month_sales_of(curated: DataFrame) -> DataFrame:
    """Number of sales and total amount per district and month (null district is its own group)."""
    return curated.groupBy(*DISTRICT_MONTH).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count("deal_amount").alias("priced"),
        _amount_total().alias("amount_total"),
    )


def median_price_per_area_of(curated: DataFrame) -> DataFrame:
    """Exact median price per m² per district and month; an even count averages the middle two.

    The middle values are found by distributed selection, so no group's values are gathered in one task.
    """
    priced = _priced_with_area(curated).select(*DISTRICT_MONTH, _ppm2().alias("ppm2"))
    med = exact_median(priced, DISTRICT_MONTH, "ppm2")
    return med.select(*DISTRICT_MONTH, F.col("median").alias("median_ppm2"), F.col("n").alias("trades"))


def top_complexes_by_volume_of(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most traded complexes per district, ties by name in code-point order."""
    counts = (
        curated.filter(F.col("apt_name").isNotNull() & F.col("sgg_code").isNotNull())
        .groupBy("sgg_code", "apt_name")
        .agg(F.count(F.lit(1)).alias("trades"))
    )
    w = Window.partitionBy("sgg_code").orderBy(F.col("trades").desc(), F.col("apt_name").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("sgg_code", "rank", "apt_name", "trades")


def sido_month_rollup_of(curated: DataFrame, regions: DataFrame) -> DataFrame:
    """Sales per month at district, province and national level.

    Sales are combined by district and month first, so that only these sums are joined to the districts and
    expanded for the three levels.  Adaptive execution broadcasts the list of districts when its measured size is
    under the broadcast threshold, and falls back to a shuffle join when it is larger.
    """
    lookup = regions.select(F.col("lawd_cd").alias("sgg_code"), "sido_name")
    joined = district_month_sales_of(curated).join(lookup, "sgg_code", "left")
    rolled = joined.rollup("year", "month", "sido_name", "sgg_code").agg(
        F.sum("trades").alias("trades"),
        F.sum("amount_total").alias("amount_total"),
        F.grouping_id("year", "month", "sido_name", "sgg_code").alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "district").when(F.col("_gid") == 1, "province").when(
        F.col("_gid") == 3, "all")
    return (
        rolled.withColumn("level", level)
        .filter(F.col("level").isNotNull())
        .select("level", "sido_name", "sgg_code", "year", "month", "trades", "amount_total")
    )


def year_over_year_district_price_of(curated: DataFrame) -> DataFrame:
    """Average price per m² per district and month, against the same month one year before."""
    avg = _priced_with_area(curated).groupBy(*DISTRICT_MONTH).agg(F.avg(_ppm2()).alias("avg_ppm2"))
    last_year = Window.partitionBy("sgg_code", "month").orderBy("year").rangeBetween(-1, -1)
    out = avg.withColumn("prev_avg_ppm2", F.first("avg_ppm2").over(last_year))
    return out.withColumn("yoy_change", F.col("avg_ppm2") / F.col("prev_avg_ppm2") - F.lit(1.0)).select(
        *DISTRICT_MONTH, "avg_ppm2", "prev_avg_ppm2", "yoy_change")


def rolling_three_month_volume_of(curated: DataFrame) -> DataFrame:
    """Monthly sales per district and the total of that month and the two calendar months before."""
    counts = curated.groupBy(*DISTRICT_MONTH).agg(F.count(F.lit(1)).alias("trades"))
    idx = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy("sgg_code").orderBy(idx).rangeBetween(-2, 0)
    return counts.withColumn("trades_3m", F.sum("trades").over(w)).select(*DISTRICT_MONTH, "trades", "trades_3m")


def district_rank_by_month_of(curated: DataFrame) -> DataFrame:
    """Districts ranked by sales within each month; ties share a rank and the next rank is skipped."""
    counts = curated.filter(F.col("sgg_code").isNotNull()).groupBy("year", "month", "sgg_code").agg(
        F.count(F.lit(1)).alias("trades"))
    w = Window.partitionBy("year", "month").orderBy(F.col("trades").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def complex_price_history_of(curated: DataFrame) -> DataFrame:
    """Yearly sales count, average amount and average area per complex."""
    return (
        curated.filter(F.col("sgg_code").isNotNull() & F.col("apt_name").isNotNull())
        .groupBy("sgg_code", "apt_name", "year")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.avg("deal_amount").alias("avg_amount"),
            F.avg("exclusive_area").alias("avg_area"),
        )
    )


def approx_distinct_complexes_of(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct complexes per district and year (HyperLogLog++, ``rsd`` relative error)."""
    return curated.groupBy("sgg_code", "year").agg(
        F.approx_count_distinct("apt_name", rsd).alias("complexes_est"),
        F.count(F.lit(1)).alias("trades"),
    )


def approx_price_quantiles_of(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the amount per district and year (rank error about n / accuracy)."""
    q = F.percentile_approx("deal_amount", [0.25, 0.5, 0.75], accuracy)
    out = curated.filter(F.col("deal_amount").isNotNull()).groupBy("sgg_code", "year").agg(
        q.alias("_q"), F.count(F.lit(1)).alias("trades"))
    return out.select(
        "sgg_code", "year",
        F.col("_q")[0].cast("int").alias("p25"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p75"),
        "trades",
    )


# Jobs over a folder of source tables: each reads the curated table of those sources (built once).

def district_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicator: number of sales and total amount per district and month."""
    return district_month_sales_of(curated_table(spark, tables_dir))


def median_price_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price per m² of private area per district and month."""
    return median_price_per_area_of(curated_table(spark, tables_dir))


def top_complexes_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most traded complexes in each district over all months."""
    return top_complexes_by_volume_of(curated_table(spark, tables_dir))


def sido_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales at district, province and national level."""
    return sido_month_rollup_of(curated_table(spark, tables_dir), Tables(spark, tables_dir).regions)


def year_over_year_district_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average price per m² per district and month and its change against a year before."""
    return year_over_year_district_price_of(curated_table(spark, tables_dir))


def rolling_three_month_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly district sales with the three-month rolling total."""
    return rolling_three_month_volume_of(curated_table(spark, tables_dir))


def district_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts ranked by number of sales within each month."""
    return district_rank_by_month_of(curated_table(spark, tables_dir))


def complex_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sales count and average amount per complex."""
    return complex_price_history_of(curated_table(spark, tables_dir))


def approx_distinct_complexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct complexes traded per district and year."""
    return approx_distinct_complexes_of(curated_table(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of sale amount per district and year."""
    return approx_price_quantiles_of(curated_table(spark, tables_dir))


# DuckDB SQL stating what the reports above return, over the source tables; the tests compare with it.
_C = curated_history_cte()

DISTRICT_MONTH_SALES_SQL = f"""WITH {_C}
SELECT sgg_code, year, month, count(*) AS trades, count(deal_amount) AS priced,
       CAST(sum(deal_amount) AS BIGINT) AS amount_total
FROM curated GROUP BY ALL"""

MEDIAN_PRICE_PER_AREA_SQL = f"""WITH {_C}
SELECT sgg_code, year, month, median(deal_amount / exclusive_area) AS median_ppm2, count(*) AS trades
FROM curated WHERE deal_amount IS NOT NULL AND exclusive_area > 0 GROUP BY ALL"""

TOP_COMPLEXES_BY_VOLUME_SQL = f"""WITH {_C},
counts AS (SELECT sgg_code, apt_name, count(*) AS trades FROM curated
           WHERE apt_name IS NOT NULL AND sgg_code IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY sgg_code
                  ORDER BY trades DESC, apt_name ASC) AS INTEGER) AS rank FROM counts)
SELECT sgg_code, rank, apt_name, trades FROM ranked WHERE rank <= 10"""

SIDO_MONTH_ROLLUP_SQL = f"""WITH {_C},
j AS (SELECT c.*, r.sido_name FROM curated c LEFT JOIN regions r ON c.sgg_code = r.lawd_cd)
SELECT 'district' AS level, sido_name, sgg_code, year, month, count(*) AS trades,
       CAST(sum(deal_amount) AS BIGINT) AS amount_total FROM j GROUP BY sido_name, sgg_code, year, month
UNION ALL
SELECT 'province', sido_name, NULL, year, month, count(*), CAST(sum(deal_amount) AS BIGINT)
FROM j GROUP BY sido_name, year, month
UNION ALL
SELECT 'all', NULL, NULL, year, month, count(*), CAST(sum(deal_amount) AS BIGINT) FROM j GROUP BY year, month"""

YEAR_OVER_YEAR_DISTRICT_PRICE_SQL = f"""WITH {_C},
a AS (SELECT sgg_code, year, month, avg(deal_amount / exclusive_area) AS avg_ppm2 FROM curated
      WHERE deal_amount IS NOT NULL AND exclusive_area > 0 GROUP BY ALL)
SELECT a.sgg_code, a.year, a.month, a.avg_ppm2, p.avg_ppm2 AS prev_avg_ppm2,
       a.avg_ppm2 / p.avg_ppm2 - 1 AS yoy_change
FROM a LEFT JOIN a p ON a.sgg_code IS NOT DISTINCT FROM p.sgg_code AND p.year = a.year - 1
                     AND p.month = a.month"""

ROLLING_THREE_MONTH_VOLUME_SQL = f"""WITH {_C},
m AS (SELECT sgg_code, year, month, count(*) AS trades, year * 12 + month - 1 AS idx FROM curated GROUP BY ALL)
SELECT a.sgg_code, a.year, a.month, a.trades,
       CAST((SELECT sum(b.trades) FROM m b WHERE b.sgg_code IS NOT DISTINCT FROM a.sgg_code
             AND b.idx BETWEEN a.idx - 2 AND a.idx) AS BIGINT) AS trades_3m
FROM m a"""

DISTRICT_RANK_BY_MONTH_SQL = f"""WITH {_C},
m AS (SELECT year, month, sgg_code, count(*) AS trades FROM curated WHERE sgg_code IS NOT NULL GROUP BY ALL)
SELECT year, month, sgg_code, trades,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY trades DESC) AS INTEGER) AS rank FROM m"""

COMPLEX_PRICE_HISTORY_SQL = f"""WITH {_C}
SELECT sgg_code, apt_name, year, count(*) AS trades, avg(deal_amount) AS avg_amount,
       avg(exclusive_area) AS avg_area
FROM curated WHERE sgg_code IS NOT NULL AND apt_name IS NOT NULL GROUP BY ALL"""

APPROX_DISTINCT_COMPLEXES_EXACT_SQL = f"""WITH {_C}
SELECT sgg_code, year, count(DISTINCT apt_name) AS complexes, count(*) AS trades FROM curated GROUP BY ALL"""

CURATED_HISTORY_SQL = f"WITH {_C} SELECT * FROM curated"
