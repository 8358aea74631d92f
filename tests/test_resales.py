"""Repeat sales and the price index on rows made up for the test, against plain Python."""

import numpy as np
import pytest

from tradeyard.plans import resales
from tradeyard.schema import RECORD_FIELDS

REGISTER = "lawd_cd string, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)


def sale(date, amount, **changed):
    year, month, day = date.split("-")
    fields = dict(lawd_cd="11110", dealYear=year, dealMonth=month, dealDay=day, dealAmount=amount, aptNm="Hill", jibun="7-1",
                  aptDong="101", floor="3", excluUseAr="84.90") | changed
    return tuple(fields.get(name) for name in ("lawd_cd", *RECORD_FIELDS))


def test_sales_are_compared_with_the_one_before(spark):
    rows = [
        sale("2020-1-5", "1,000"), sale("2020-01-05", " 1000"), sale("2020-1-5", "1,200"),  # one sale twice, then one of the same day
        sale("2021-2-1", "0"), sale("2022-2-1", "600", aptNm=" Hill "), sale("2021-9-9", "900", cdealType=" O "),
        sale("2021-3-3", None), sale("2021-2-30", "800"), sale("2021-3-3", "700", aptDong="  "), sale("2021-3-3", "700", floor="B1"),
        sale("2021-3-3", "700", lawd_cd="11111"), sale("2021-3-3", "700", excluUseAr="84.91"),
    ]
    found = resales.repeat_sales_of(spark.createDataFrame(rows, REGISTER)).orderBy("deal_date", "deal_amount").collect()
    assert [(str(r.prev_date), str(r.deal_date), r.prev_amount, r.deal_amount) for r in found] == [
        ("2020-01-05", "2020-01-05", 1000, 1200), ("2020-01-05", "2021-02-01", 1200, 0), ("2021-02-01", "2022-02-01", 0, 600)]
    assert found[0].change == pytest.approx(0.2) and found[1].change == -1 and found[2].change is None


def index_of(spark, pairs, factor=1):
    rows = [(a, b, int(x * factor), int(y * factor)) for a, b, x, y in pairs]
    df = spark.createDataFrame(rows, "a string, b string, prev_amount int, deal_amount int").selectExpr(
        "CAST(a AS DATE) AS prev_date", "CAST(b AS DATE) AS deal_date", "prev_amount", "deal_amount")
    return {(r.year, r.quarter): (r["index"], r.pairs) for r in resales.quarterly_price_index_of(df).collect()}


def test_index_equals_least_squares(spark):
    rng = np.random.default_rng(1)
    pairs, equations, changes = [], [], []
    for _ in range(60):
        a, b = sorted(rng.choice(8, 2, replace=False))
        x, y = rng.integers(500, 900, 2)
        pairs.append((f"{2020 + a // 4}-{a % 4 * 3 + 1:02d}-15", f"{2020 + b // 4}-{b % 4 * 3 + 3:02d}-15", x, y))
        equations.append([int(k == b) - int(k == a) for k in range(7)])  # the last quarter is the base
        changes.append(np.log(y / x))
    levels = np.linalg.lstsq(np.array(equations, float), np.array(changes), rcond=None)[0]
    found = index_of(spark, pairs)
    assert [found[2020 + k // 4, k % 4 + 1][0] for k in range(8)] == pytest.approx([*100 * np.exp(levels), 100])
    scaled = index_of(spark, pairs, factor=1000)
    assert [v[0] for _, v in sorted(scaled.items())] == pytest.approx([v[0] for _, v in sorted(found.items())])


def test_quarters_without_a_chain_to_the_base_have_no_index(spark):
    found = index_of(spark, [
        ("2020-01-01", "2020-04-01", 100, 200), ("2020-07-01", "2021-01-01", 100, 110), ("2020-10-01", "2020-07-01", 0, 5),
        ("2021-01-01", "2021-03-31", 100, 500),  # both in one quarter
    ])
    assert {k: v[1] for k, v in found.items()} == {(2020, 1): 1, (2020, 2): 1, (2020, 3): 1, (2021, 1): 1}
    assert found[2020, 1][0] is None and found[2020, 2][0] is None
    assert found[2021, 1][0] == 100 and found[2020, 3][0] == pytest.approx(100 / 1.1)
    assert index_of(spark, [("2020-01-01", "2020-02-01", 1, 2)]) == {}


def test_cancelled_sales_find_the_next_valid_one(spark):
    rows = [
        sale("2020-1-5", "2,000", cdealType="O"), sale("2020-1-5", "2000", cdealType=" O "),  # one cancelled sale, reported twice
        sale("2020-1-4", "900"), sale("2020-3-1", "1,600"), sale("2020-3-1", "1,500"), sale("2020-2-1", "100", aptDong="102"),
        sale("2020-3-1", "1,500", cdealType="O"), sale("2020-3-2", "0", cdealType="O"), sale("2021-1-1", None, cdealType="O"),
    ]
    found = resales.sales_after_cancellation_of(spark.createDataFrame(rows, REGISTER)).orderBy("deal_date").collect()
    assert [(str(r.deal_date), r.deal_amount, str(r.next_date), r.next_amount, r.days, r.change) for r in found] == [
        ("2020-01-05", 2000, "2020-03-01", 1500, 56, -0.25), ("2020-03-01", 1500, "2020-03-01", 1500, 0, 0.0),
        ("2020-03-02", 0, "None", None, None, None)]
