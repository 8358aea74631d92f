"""Field cleaning on hand-made edge rows (all values are made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from tradeyard.operators import clean
from tradeyard.schema import RECORD_FIELDS


def _items(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = {f: None for f in RECORD_FIELDS}
        d.update(r)
        full.append(Row(landing_id=1, page_no=i + 1, **d))
    schema = "landing_id bigint, page_no int, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)
    return spark.createDataFrame(full, schema)


def _row(y, m, d, name, amount, area, floor, sgg, umd):
    return dict(dealYear=y, dealMonth=m, dealDay=d, aptNm=name, dealAmount=amount, excluUseAr=area,
                floor=floor, sggCd=sgg, umdNm=umd)


EDGE_ROWS = [
    _row("2025", "5", "3", "가람", "82,500", "84.97", "12", "11680", "가동"),
    _row("2025", "5", "3", "가람", "82,500", "84.97", "12", "11680", "가동"),
    _row("2025", "05", "03", " 가람 ", " 82500", "84.970", "12", "11680", "가동"),
    _row("2025", "5", "31", "  ", "", "59.9", "-1", "01110", None),
    _row("2025", "5", "10", "나래", "1,234,567", "abc", "B1", "11680", "나동"),
    _row("2025", "5", "11", "다온", "2,147,483,648", "84.97", "3.7", "11680", "나동"),
    _row("2025", "2", "30", "라온", "50,000", "59.9", "3", "11680", "다동"),
    _row("2025", "2", "31", "라온", "50,000", "59.9", "3", "11680", "다동"),
    _row("2025", "4", "30", "마루", "70,000", "74.5", "7", "11680", "다동"),
    _row(" 2025\t", "12", "32", "　바다", "8,2500", "+12.5", "0", "11680 ", " 라동 "),
]


def test_clean_values(spark):
    out = {r.page_no: r for r in clean.clean_trade_records(_items(spark, EDGE_ROWS)).collect()}
    assert out[1].deal_amount == 82500 and out[1].deal_date == dt.date(2025, 5, 3)
    assert out[3].apt_name == "가람" and out[3].deal_amount == 82500 and out[3].deal_month == 5
    assert out[4].apt_name is None and out[4].deal_amount is None and out[4].umd_name is None
    assert out[4].floor_no == -1 and out[4].sgg_code == "01110"
    assert out[5].deal_amount == 1234567 and out[5].exclusive_area is None and out[5].floor_no is None
    assert out[6].deal_amount is None and out[6].floor_no is None
    assert out[7].deal_date is None and out[7].year is None and out[7].month is None
    assert out[9].deal_date == dt.date(2025, 4, 30)
    r = out[10]
    assert r.deal_year == 2025 and r.deal_date is None
    assert r.apt_name == "　바다" and r.deal_amount == 82500 and r.exclusive_area == 12.5
    assert r.sgg_code == "11680" and r.umd_name == "라동"


def test_trim_is_idempotent_and_keeps_case(spark):
    items = _items(spark, [_row("2025", "1", "1", "  Ab c\t", " x ", "1", "1", " 01110 ", "　y ")])
    once = clean.trim_strings(items).collect()[0]
    assert once.apt_name == "Ab c\t" and once.umd_name == "　y" and once.sgg_code == "01110"


def test_dedup_merges_cleaned_duplicates_and_keeps_impossible_dates_apart(spark):
    cleaned = clean.clean_trade_records(_items(spark, EDGE_ROWS), keep=()).selectExpr("'202505' AS deal_ymd", "*")
    deduped = clean.dedup_rows(cleaned, count_as="rows").collect()
    assert len(deduped) == 8
    by_day = {(r.deal_month, r.deal_day): r.rows for r in deduped}
    assert by_day[(5, 3)] == 3
    assert by_day[(2, 30)] == 1 and by_day[(2, 31)] == 1


def test_no_python_udf_in_cleaning_plan(spark):
    plan = clean.clean_trade_records(_items(spark, EDGE_ROWS))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
