from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest

from tradeyard.plans.valuation import price_against_recent_sales_of
from tradeyard.schema import CURATED_SCHEMA


def made_up_sales(spark, n=400):
    """Sales invented for the test: few complexes, many sizes and six years, with repeated rows."""
    rng, rows = random.Random(5), []
    for _ in range(n):
        day = dt.date(2019, 1, 1) + dt.timedelta(days=rng.choice([0, 1, 364, 365, 366, 1460]) + rng.randrange(600))
        row = {"apt_name": rng.choice("ab"), "deal_amount": rng.randrange(100, 900), "exclusive_area": rng.randrange(240, 420) / 10,
               "floor_no": None, "sgg_code": "1", "umd_name": None, "deal_date": day, "year": day.year, "month": day.month}
        rows += [row] * rng.choice([1, 1, 2])
    return spark.createDataFrame([tuple(r[f.name] for f in CURATED_SCHEMA.fields) for r in rows], CURATED_SCHEMA), rows


@pytest.mark.parametrize("batch", [7, 10000])
def test_comparison_equals_brute_force_whatever_the_batches(spark, batch):
    sales, rows = made_up_sales(spark)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = price_against_recent_sales_of(sales).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)

    def expected(a):
        near = [b["deal_amount"] / b["exclusive_area"] for b in rows
                if b["apt_name"] == a["apt_name"] and abs(int(a["exclusive_area"]) - int(b["exclusive_area"])) <= 3
                and 1 <= (a["deal_date"] - b["deal_date"]).days <= 365]
        return len(near), round(median(near), 9) if near else None

    key = lambda r: (r["apt_name"], r["deal_date"], r["exclusive_area"], r["deal_amount"])
    assert sorted((*key(r), r["comparables"], r["usual_ppm2"] and round(r["usual_ppm2"], 9)) for r in got) == sorted(
        (*key(r), *expected(r)) for r in rows)


def test_comparison_does_not_join_sales_with_sales(spark, capsys):
    price_against_recent_sales_of(made_up_sales(spark, 5)[0]).explain()
    assert "Join" not in capsys.readouterr().out
