"""Raw JSON documents: envelope shapes, corrupt files, landing and read-back (documents made up)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tradeyard.operators.nested import parse_documents
from tradeyard.plans.curate import curate_raw_files, document_records, publish
from tradeyard.sources import curated as sink
from tradeyard.sources import raw_zone
from tradeyard.sources.workspace import new_location


def doc(item, total):
    body = {"items": None if item is None else {"item": item}, "numOfRows": "1000", "pageNo": "1",
            "totalCount": str(total)}
    return json.dumps({"response": {"header": {"resultCode": "000"}, "body": body}}, ensure_ascii=False, indent=4)


REC = {"dealYear": "2025", "dealMonth": "5", "dealDay": "3", "aptNm": "가람", "dealAmount": "82,500",
       "extraField": "x"}


def _docs(spark, texts):
    rows = [(i, "202505", f"0111{i}", f"apartment_trade/deal_ymd=202505/lawd_cd=0111{i}/d.json", t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, deal_ymd string, lawd_cd string, path string, doc string")


def test_shapes_in_one_month(spark):
    docs = _docs(spark, [doc([REC, REC], 2), doc(REC, 1), doc(None, 0), '{"response": {"body": '])
    got = {r.doc_id: (r.shape, r.item_count) for r in parse_documents(docs).collect()}
    assert got == {0: ("many", 2), 1: ("one", 1), 2: ("none", 0), 3: ("corrupt", None)}


def test_records_keep_unknown_fields_and_flatten_three_shapes(spark):
    docs = _docs(spark, [doc([REC, REC], 2), doc(REC, 1), doc(None, 0)])
    recs = document_records(docs).collect()
    assert len(recs) == 3 and all(r.aptNm == "가람" for r in recs)
    parsed = parse_documents(docs).select(F.explode("records").alias("r")).collect()
    assert all(r.r["extraField"] == "x" for r in parsed)


def test_corrupt_current_document_fails_naming_it(spark):
    docs = _docs(spark, [doc(REC, 1), '{"response": {"body": '])
    with pytest.raises(Exception, match="lawd_cd=01111"):
        document_records(docs).collect()


def test_land_and_read_back_round_trip(spark):
    root = new_location(spark, "raw")
    units = spark.createDataFrame([("202505", "01110", 2, 1000), ("202505", "01111", 0, 1000)],
                                  "deal_ymd string, lawd_cd string, total_count int, page_size int")
    recs = spark.createDataFrame(
        [("202505", "01110", 1, 1, {"aptNm": "　가람 & 나래", "floor": None}), ("202505", "01110", 1, 2, {"aptNm": "b"})],
        "deal_ymd string, lawd_cd string, page_no int, item_no int, record map<string,string>")
    raw_zone.write_documents(raw_zone.unit_documents(units, recs), root)
    back = parse_documents(raw_zone.read_documents(spark, root, ["202505"]))
    got = {r.lawd_cd: r for r in back.collect()}
    assert got["01110"].item_count == 2 and got["01111"].item_count == 0 and got["01111"].shape == "many"
    first = got["01110"].records[0]
    assert first == {"aptNm": "　가람 & 나래"}
    text = raw_zone.read_documents(spark, root, ["202505"]).filter(F.col("lawd_cd") == "01110").first().doc
    assert "가람" in text


def test_documents_are_streamed_in_record_order(spark):
    """Many records of two units, shuffled; no step gathers a unit (records made up for the test)."""
    root = new_location(spark, "raw")
    rows = [("202505", code, k // 50 + 1, k % 50 + 1, {"aptNm": f'{k} "가"\\'}) for k in range(700) for code in ("1", "2")]
    records = spark.createDataFrame(rows, "deal_ymd string, lawd_cd string, page_no int, item_no int, record map<string,string>")
    units = spark.createDataFrame([("202505", code, 700, 50) for code in "123"], "deal_ymd string, lawd_cd string, total_count int, page_size int")
    lines = raw_zone.unit_documents(units, records.repartition(5))
    assert "collect_list" not in lines._jdf.queryExecution().toString()
    raw_zone.write_documents(lines, root)
    found = {r.lawd_cd: json.loads(r.doc)["response"]["body"] for r in raw_zone.read_documents(spark, root).collect()}
    assert [r["aptNm"] for r in found["1"]["items"]["item"]] == [f'{k} "가"\\' for k in range(700)]
    assert found["1"] == found["2"] and found["3"] == {"items": {"item": []}, "totalCount": "700", "numOfRows": "50", "pageNo": "1"}


def test_copied_documents_keep_their_landing_time(spark):
    import os

    root = new_location(spark, "raw")
    units = spark.createDataFrame([("202505", "1", 0, 50)], "deal_ymd string, lawd_cd string, total_count int, page_size int")
    records = spark.createDataFrame([], "deal_ymd string, lawd_cd string, page_no int, item_no int, record map<string,string>")
    raw_zone.write_documents(raw_zone.unit_documents(units, records), root)
    before = raw_zone.read_documents(spark, root).first()
    os.utime(before.path.removeprefix("file:"), (10**9, 10**9))
    assert raw_zone.read_documents(spark, root).first().landed_at == before.landed_at


def test_rewrite_replaces_only_its_units(spark):
    root = new_location(spark, "raw")
    units = spark.createDataFrame([("202505", "01110", 0, 10), ("202505", "01111", 0, 10)],
                                  "deal_ymd string, lawd_cd string, total_count int, page_size int")
    empty = spark.createDataFrame([], "deal_ymd string, lawd_cd string, page_no int, item_no int, "
                                      "record map<string,string>")
    raw_zone.write_documents(raw_zone.unit_documents(units, empty), root)
    one = units.filter(F.col("lawd_cd") == "01110").withColumn("total_count", F.lit(5))
    raw_zone.write_documents(raw_zone.unit_documents(one, empty), root)
    got = {r.lawd_cd: r.total_count for r in parse_documents(raw_zone.read_documents(spark, root)).collect()}
    assert got == {"01110": 5, "01111": 0}


def _batch(spark, rows):
    return spark.createDataFrame(rows, "deal_ymd string, deal_year int, deal_month int, deal_day int, "
                                       "apt_name string, deal_amount int, exclusive_area double, floor_no int, "
                                       "sgg_code string, umd_name string, deal_date date, year int, month int")


def test_publish_replaces_only_batch_months_and_sets_aside_strays(spark):
    import datetime as dt
    out = new_location(spark, "pub")
    april = ("202504", 2025, 4, 1, "a", 1, 1.0, 1, "1", "x", dt.date(2025, 4, 1), 2025, 4)
    may = ("202505", 2025, 5, 1, "m", 1, 1.0, 1, "1", "x", dt.date(2025, 5, 1), 2025, 5)
    stray = ("202505", 2025, 4, 2, "s", 1, 1.0, 1, "1", "x", dt.date(2025, 4, 2), 2025, 4)
    publish(spark, _batch(spark, [april, may]), f"{out}/t", f"{out}/aside", ["202504", "202505"])
    may2 = may[:4] + ("m2",) + may[5:]
    publish(spark, _batch(spark, [may2, stray]), f"{out}/t", f"{out}/aside", ["202505"])
    names = sorted(r.apt_name for r in sink.read_curated(spark, f"{out}/t").collect())
    assert names == ["a", "m2"]
    aside = spark.read.parquet(f"{out}/aside").collect()
    assert [r.apt_name for r in aside] == ["s"]


def test_empty_reload_fails_without_clear(spark):
    out = new_location(spark, "pub")
    with pytest.raises(RuntimeError, match="202505"):
        publish(spark, _batch(spark, []), f"{out}/t", f"{out}/aside", ["202505"])


def test_partition_columns_must_exist(spark):
    with pytest.raises(ValueError, match="nope"):
        sink.write_partitioned(_batch(spark, []), new_location(spark, "x"), ["nope"])


def test_reads_indented_documents_written_by_other_tools(spark):
    """Indented documents in unit folders, one file each (records made up for the test)."""
    import os

    root = new_location(spark, "raw-indented")
    docs = {"01110": doc([REC, REC], 2), "01111": doc(REC, 1), "01112": doc(None, 0)}
    for code, text in docs.items():
        folder = os.path.join(root, "apartment_trade", "deal_ymd=202505", f"lawd_cd={code}")
        os.makedirs(folder)
        with open(os.path.join(folder, f"apt_trade_202505_{code}.json"), "w", encoding="utf-8") as f:
            f.write(text)
    read = raw_zone.read_documents(spark, root, ["202505"])
    got = {(r.lawd_cd, r.shape, r.item_count) for r in parse_documents(read).collect()}
    assert got == {("01110", "many", 2), ("01111", "one", 1), ("01112", "none", 0)}
    assert document_records(read).count() == 3
    published = curate_raw_files(spark, root, ["202505"], f"{root}/curated", f"{root}/aside")
    assert [(r.apt_name, r.deal_amount) for r in published.collect()] == [("가람", 82500)]


def test_corrupt_or_missing_files_leave_the_table_as_it_was(spark):
    """A month published from files is not touched by a later run that fails (documents made up for the test)."""
    import os

    root = new_location(spark, "raw-failing")
    folder = os.path.join(root, "apartment_trade", "deal_ymd=202505", "lawd_cd=01110")
    os.makedirs(folder)
    path = os.path.join(folder, "apt_trade_202505_01110.json")

    def curate(text, month="202505"):
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        curate_raw_files(spark, root, [month], f"{root}/curated", f"{root}/aside")

    curate(doc([REC], 1))
    before = sink.read_curated(spark, f"{root}/curated").collect()
    with pytest.raises(Exception, match="apt_trade_202505_01110.json"):
        curate(doc([REC, REC | {"aptNm": "other"}], 2)[:-9])
    with pytest.raises(Exception, match="202506"):
        curate(doc([REC], 1), "202506")
    assert sink.read_curated(spark, f"{root}/curated").collect() == before


def test_publishing_shows_in_the_catalog_table_and_repeats_safely(spark):
    import datetime as dt

    out, table = new_location(spark, "catalog"), "published_months"
    months = {"202504": dt.date(2025, 4, 1), "202505": dt.date(2025, 5, 1)}
    for month in ("202504", "202505", "202505"):
        day = months[month]
        row = (month, day.year, day.month, 1, "a", 1, 1.0, 1, "1", "x", day, day.year, day.month)
        publish(spark, _batch(spark, [row]), f"{out}/t", f"{out}/aside", [month], table=table)
        rows = spark.sql(f"SELECT month, count(*) FROM {table} GROUP BY month ORDER BY month").collect()
        assert [tuple(r) for r in rows] == [(4, 1), (5, 1)][: int(month[-1]) - 3]
    spark.sql(f"DROP TABLE {table}")
