"""Prices of single sales: records within a complex, comparison with recent sales, and estimates learnt from
past years.

All jobs read the curated table.

The estimate multiplies the private area by a price per m².  Its logarithm is the sum of the market's level,
carried on from its growth in the years before, and of effects for district, neighbourhood, complex and home size.  An effect is the mean of what the
levels above it leave unexplained, drawn towards zero by as much as that mean is likely to be noise.  How
much that is follows from the data at each level, so a level that explains nothing is ignored, and a
complex with two sales counts for less than one with two hundred.  What was never seen has no effect, so every
sale gets an estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeyard.operators.recent import with_recent_median
from tradeyard.plans.curate import curated_table
from tradeyard.plans.sql_parts import CURATED9, curated_history_cte
from tradeyard.schema import CURATED_COLUMNS
from tradeyard.sources.workspace import new_location

HOME_TYPE: tuple[str, ...] = ("sgg_code", "apt_name", "exclusive_area")

#: What has an effect on the price per m², from the widest to the narrowest.
LEVELS: tuple[tuple[str, ...], ...] = (
    ("sgg_code",), ("sgg_code", "umd_name"), ("sgg_code", "umd_name", "apt_name"),
    ("sgg_code", "umd_name", "apt_name", "exclusive_area"),
)
#: Years whose growth is carried on to the year that is estimated.
GROWTH_YEARS = 3


def record_high_sales_of(curated: DataFrame) -> DataFrame:
    """Sales above every earlier amount of their complex and home size, with the record they broke.

    Sales of one date are not compared with each other, so a date can bring several records.  The running
    maximum goes over one row per date, and only dates that bring a record are joined back to the sales.
    """
    sales = curated.dropna(subset=[*HOME_TYPE, "deal_amount"])
    days = sales.groupBy(*HOME_TYPE, "deal_date").agg(F.max("deal_amount").alias("high"))
    earlier = Window.partitionBy(*HOME_TYPE).orderBy("deal_date").rowsBetween(Window.unboundedPreceding, -1)
    records = days.withColumn("previous_high", F.max("high").over(earlier)).filter("high > previous_high").drop("high")
    return sales.join(records, [*HOME_TYPE, "deal_date"]).filter("deal_amount > previous_high").select(
        *CURATED_COLUMNS, "previous_high")


def price_against_recent_sales_of(curated: DataFrame, days: int = 365, metres: int = 3) -> DataFrame:
    """Every sale with the exact median price per m² of similar homes in its complex over the ``days`` before it.

    Similar homes differ by at most ``metres`` in whole m².  A ratio far from 1 is a typing error or an unusual
    deal.  Sales without a complex, a positive amount or a positive area are left out.

    Every sale is moved once, and about half of them a second time, whatever the number of comparable ones.
    """
    sales = curated.filter("sgg_code IS NOT NULL AND apt_name IS NOT NULL AND deal_amount > 0 AND exclusive_area > 0").select(
        *CURATED_COLUMNS, F.floor("exclusive_area").alias("size"), (F.col("deal_amount") / F.col("exclusive_area")).alias("ppm2"))
    compared = with_recent_median(sales, ["sgg_code", "apt_name"], "size", "deal_date", "ppm2", days, metres)
    return compared.select(*CURATED_COLUMNS, "comparables", F.col("median").alias("usual_ppm2"), (F.col("ppm2") / F.col("median")).alias("ratio"))


def _same(level: tuple[str, ...], left: str, right: str) -> Column:
    """Null-safe equality on the columns of a level: rows without a neighbourhood are a group, too."""
    condition = F.lit(True)
    for c in level:
        condition = condition & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return condition


def _with_effect(rows: DataFrame, level: tuple[str, ...], effects: DataFrame) -> DataFrame:
    return rows.alias("r").join(effects.alias("e"), _same(level, "r", "e"), "left").select(
        "r.*", F.coalesce("e.effect", F.lit(0.0)).alias("effect"))


def yearly_growth(cells: DataFrame) -> DataFrame:
    """Level of every year against the last one (``year``, ``effect``), from changes within districts.

    A year's change is that of the districts with sales in it and the year before, so the level stays when an
    expensive district drops out of the data.
    """
    districts = cells.groupBy("sgg_code", "year").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("level"))
    before = F.lag(F.struct("year", "n", "level")).over(Window.partitionBy("sgg_code").orderBy("year"))
    weight = F.when(F.col("before.year") == F.col("year") - 1, F.col("n") * F.col("before.n") / (F.col("n") + F.col("before.n")))
    change = F.sum(weight * (F.col("level") - F.col("before.level"))) / F.sum(weight)
    changes = districts.withColumn("before", before).groupBy("year").agg(F.coalesce(change, F.lit(0.0)).alias("change"))
    later = Window.orderBy("year").rowsBetween(1, Window.unboundedFollowing)
    return changes.select("year", (-F.coalesce(F.sum("change").over(later), F.lit(0.0))).alias("effect"))


def level_effects(cells: DataFrame, level: tuple[str, ...]) -> DataFrame:
    """The effect of every group of ``level`` on ``total / n``, drawn towards zero.

    ``cells`` has the columns of the level, ``n`` sales, and the sum and sum of squares of what is not
    explained yet.  The variance within groups and between them is estimated as in an analysis of variance.
    """
    groups = cells.groupBy(*level).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    own = F.col("total") * F.col("total") / F.col("n")
    s = groups.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"),
                   F.sum(own).alias("between"), F.sum(F.col("squares") - own).alias("within")).first()
    if not s.n:
        return groups.select(*level, F.lit(0.0).alias("effect"))
    noise = max(s.within, 0.0) / max(s.n - s.groups, 1)
    spread = (s.between - s.groups * noise) / s.n
    drawn = F.col("total") / (F.col("n") + noise / spread) if spread > 0 else F.lit(0.0)
    return groups.select(*level, drawn.alias("effect"))


def estimate_sale_prices_of(curated: DataFrame, year: int) -> DataFrame:
    """The sales of ``year`` with ``estimated_amount``, learnt from all sales of earlier years.

    Only sales with a positive amount and area count.  The amounts of ``year`` itself are not used.  The
    training sales are combined to one row per year and kind of home before anything is learnt.
    """
    spark = curated.sparkSession
    sales = curated.filter("deal_amount > 0 AND exclusive_area > 0")
    price = F.log(F.col("deal_amount") / F.col("exclusive_area"))
    seen = sales.filter(F.col("year") < year).groupBy("year", *LEVELS[-1]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(price).alias("total"), F.sum(price * price).alias("squares"))
    cells_at = new_location(spark, "price-cells")
    seen.write.parquet(cells_at)
    cells = spark.read.parquet(cells_at)

    by_year = yearly_growth(cells)
    years = {r.year: r.effect for r in by_year.collect()}
    last = max(years, default=year - 1)
    first = min((y for y in years if y >= last - GROWTH_YEARS), default=last)
    growth = -years[first] / (last - first) if last > first else 0.0
    cells = _without_effect(_with_effect(cells, ("year",), by_year))
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    cells = _without_effect(cells.withColumn("effect", F.lit(mean)))
    asked = sales.filter(F.col("year") == year).withColumn("_log", F.lit(mean + growth * (year - last)))
    for level in LEVELS:
        effects = level_effects(cells, level)
        cells = _without_effect(_with_effect(cells, level, effects))
        asked = _with_effect(asked, level, effects).withColumn("_log", F.col("_log") + F.col("effect")).drop("effect")
    return asked.select(*CURATED_COLUMNS, (F.col("exclusive_area") * F.exp("_log")).alias("estimated_amount"))


def _without_effect(cells: DataFrame) -> DataFrame:
    """Take ``effect`` off every sale of the cells: of their sums, and of their sums of squares."""
    n, e, total = F.col("n"), F.col("effect"), F.col("total")
    return cells.withColumns({"total": total - n * e, "squares": F.col("squares") - 2 * e * total + n * e * e}).drop("effect")


# Jobs over a folder of source tables.

def record_high_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that set a new price record for their complex and home size."""
    return record_high_sales_of(curated_table(spark, tables_dir))


def estimate_sale_prices(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """Estimated price of every sale of a year, learnt from the years before."""
    return estimate_sale_prices_of(curated_table(spark, tables_dir), year)


def price_against_recent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale of the curated table compared with those of similar homes in its complex in the year before."""
    return price_against_recent_sales_of(curated_table(spark, tables_dir))


# DuckDB SQL stating what the jobs return; the tests compare with it.

PRICE_AGAINST_RECENT_SALES_SQL = f"""WITH {curated_history_cte()},
s AS (SELECT *, deal_amount / exclusive_area AS ppm2 FROM curated
      WHERE sgg_code IS NOT NULL AND apt_name IS NOT NULL AND deal_amount > 0 AND exclusive_area > 0)
SELECT {", ".join(f"a.{c}" for c in CURATED_COLUMNS)}, count(b.ppm2) AS comparables, median(b.ppm2) AS usual_ppm2,
       any_value(a.ppm2) / median(b.ppm2) AS ratio
FROM s a LEFT JOIN s b ON a.sgg_code = b.sgg_code AND a.apt_name = b.apt_name AND abs(floor(a.exclusive_area) - floor(b.exclusive_area)) <= 3
     AND b.deal_date BETWEEN a.deal_date - 365 AND a.deal_date - 1
GROUP BY {", ".join(f"a.{c}" for c in CURATED_COLUMNS)}"""

RECORD_HIGH_SALES_SQL = f"""WITH {curated_history_cte()},
s AS (SELECT *, max(deal_amount) OVER (PARTITION BY sgg_code, apt_name, exclusive_area ORDER BY deal_date
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous_high
      FROM curated WHERE sgg_code IS NOT NULL AND apt_name IS NOT NULL AND exclusive_area IS NOT NULL AND deal_amount IS NOT NULL)
SELECT {CURATED9}, previous_high FROM s WHERE deal_amount > previous_high"""
