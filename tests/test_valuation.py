"""Price records and estimates on rows made up for the test."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tradeyard.plans import valuation
from tradeyard.schema import CURATED_SCHEMA


def curated(spark, rows):
    return spark.createDataFrame([(apt, amount, area, 3, code, umd, day, day.year, day.month) for code, umd, apt, area, amount, day in rows], CURATED_SCHEMA)


def test_records_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    some = lambda *values: values[rng.integers(len(values))]
    rows = [(some("1", "1", "2", None), "u", some("A", "B", None), some(59.9, 84.0, None), some(None, *range(100, 110)),
             dt.date(2024, 1, 1) + dt.timedelta(int(rng.integers(12)))) for _ in range(400)]
    expected = []
    for code, _, apt, area, amount, day in rows:
        if None in (code, apt, area, amount):
            continue
        earlier = [r[4] for r in rows if (r[0], r[2], r[3]) == (code, apt, area) and r[5] < day and r[4] is not None]
        if earlier and amount > max(earlier):
            expected.append((code, apt, area, day, amount, max(earlier)))
    found = valuation.record_high_sales_of(curated(spark, rows)).select("sgg_code", "apt_name", "exclusive_area", "deal_date", "deal_amount", "previous_high")
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def market(rng, year, n=800):
    """Sales whose price per m² depends on district, complex and year."""
    rows = []
    for _ in range(n):
        code, apt = int(rng.integers(4)), int(rng.integers(10))
        price = 1000 * np.exp(0.3 * code + 0.1 * ((apt * 7 + code) % 10) + 0.05 * (year - 2020) + rng.normal() * 0.05)
        area = float(rng.integers(40, 120))
        rows.append((str(code) if code else None, f"u{apt % 3}", f"apt{apt}", area, int(price * area), dt.date(year, 1 + int(rng.integers(12)), 3)))
    return rows


def test_estimates_learn_from_past_years_only(spark):
    rng = np.random.default_rng(3)
    past = [row for year in range(2021, 2026) for row in market(rng, year)]
    new = [*market(rng, 2026), ("9", None, None, 50.0, 70_000, dt.date(2026, 5, 5)), ("1", "u1", "apt1", 50.0, 0, dt.date(2026, 5, 5))]
    sales = curated(spark, [*past, *new])
    found = valuation.estimate_sale_prices_of(sales, 2026).toPandas()
    assert len(found) == len(new) - 1 and (found.estimated_amount > 0).all()
    assert ((found.estimated_amount - found.deal_amount).abs() / found.deal_amount).median() < 0.06  # the noise alone gives 0.034
    other = sales.withColumn("deal_amount", F.when(F.col("year") == 2026, F.lit(1)).otherwise(F.col("deal_amount")))
    again = valuation.estimate_sale_prices_of(other.filter("NOT (year = 2026 AND sgg_code = '1' AND exclusive_area = 50.0 AND apt_name = 'apt1')"), 2026).toPandas()
    keys = ["sgg_code", "apt_name", "exclusive_area", "deal_date"]
    both = found.drop_duplicates(keys).merge(again.drop_duplicates(keys), on=keys)
    assert len(both) and np.allclose(both.estimated_amount_x, both.estimated_amount_y)


def test_estimates_without_a_past(spark):
    new = curated(spark, [("1", "u", "a", 50.0, 7000, dt.date(2026, 5, 5))])
    assert valuation.estimate_sale_prices_of(new, 2026).first().estimated_amount > 0
    assert valuation.estimate_sale_prices_of(new, 2025).count() == 0


def test_estimates_are_close_on_the_feed(spark, sf01_dir):
    """The median error is at most 1.25 times that of last year's median price per m² in the district."""
    found = valuation.estimate_sale_prices(spark, sf01_dir).toPandas()
    last = valuation.curated_table(spark, sf01_dir).filter("deal_amount > 0 AND exclusive_area > 0 AND year = 2025").toPandas()
    last["price"] = last.deal_amount / last.exclusive_area
    plain = found.exclusive_area * found.sgg_code.map(last.groupby("sgg_code").price.median()).fillna(last.price.median())
    error = lambda estimate: ((estimate - found.deal_amount).abs() / found.deal_amount).median()
    assert error(found.estimated_amount) <= 1.25 * error(plain)


def test_recent_sales_equal_brute_force(spark):
    """Many sales around the ends of the period, of sizes around the limit, and of one date."""
    rng = np.random.default_rng(3)
    some = lambda *values: values[rng.integers(len(values))]
    rows = [(some("1", "1", "2", None), "u", some("A", "B"), some(59.9, 60.0, 62.99, 63.0, 64.2, None, 0.0), some(None, 0, -5, *range(100, 110)),
             dt.date(2023, 1, 1) + dt.timedelta(some(0, 1, 180, 364, 365, 366, 367, 730))) for _ in range(300)]
    rows = sorted(set(rows), key=str)
    valid = [r for r in rows if r[0] and r[3] and r[4] and r[4] > 0]
    expected = {}
    for own in valid:
        prices = [r[4] / r[3] for r in valid if (r[0], r[2]) == (own[0], own[2]) and abs(int(r[3]) - int(own[3])) <= 3 and 1 <= (own[5] - r[5]).days <= 365]
        usual = float(np.median(prices)) if prices else None
        expected[own] = (len(prices), usual and round(usual, 9), usual and round(own[4] / own[3] / usual, 9))
    found = valuation.price_against_recent_sales_of(curated(spark, rows)).collect()
    assert len(found) == len(valid) and {
        (r.sgg_code, r.umd_name, r.apt_name, r.exclusive_area, r.deal_amount, r.deal_date):
            (r.comparables, r.usual_ppm2 and round(r.usual_ppm2, 9), r.ratio and round(r.ratio, 9)) for r in found} == expected
