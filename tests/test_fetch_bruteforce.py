"""XML-based jobs against a brute-force Python version over the recorded fetch table."""

from __future__ import annotations

import math
import os
import xml.etree.ElementTree as ET

import duckdb
import pyarrow.parquet as pq
import pytest

from tradeyard.plans import fetch, refresh
from tradeyard.plans.sql_parts import CLEANED12, CURATED9, sql_cleaned_select
from tradeyard.schema import RECORD_FIELDS


def _attempts(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "fetch_pages.parquet")).to_pylist()


def _text(e):
    if e is None:
        return None
    t = (e.text or "").strip(" \t\r\n")
    return t or None


def _int(s):
    try:
        return int(s.strip()) if s is not None else None
    except ValueError:
        return None


def decode(body):
    """(well_formed, has_body, result_code, total, rows, page, items) of one body."""
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return False, False, None, None, None, None, None
    is_resp = root.tag == "response"
    code = _text(root.find("header/resultCode")) if is_resp else None
    b = root.find("body") if is_resp else None
    if b is None:
        return True, False, code, None, None, None, None
    items = [{f: _text(it.find(f)) for f in RECORD_FIELDS} for it in b.findall("items/item")]
    return (True, True, code, _int(_text(b.find("totalCount"))), _int(_text(b.find("numOfRows"))),
            _int(_text(b.find("pageNo"))), items)


@pytest.fixture(params=["sf0.01", "odd"])
def fetch_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_decode_matches_python(spark, fetch_dir):
    want = {}
    for a in _attempts(fetch_dir):
        if a["body"] is None:
            continue
        wf, hb, code, total, rows, page, items = decode(a["body"])
        want[a["attempt_id"]] = (wf, hb, code, total, rows, page, len(items) if hb else None)
    got = {r.attempt_id: (r.well_formed, r.has_body, r.result_code, r.total_count, r.num_of_rows,
                          r.page_reported, r.item_count) for r in fetch.decode_xml_pages(spark, fetch_dir).collect()}
    assert got == want


def test_page_records_match_python(spark, fetch_dir):
    want = []
    for a in _attempts(fetch_dir):
        if a["body"] is None or a["http_status"] != 200:
            continue
        _, hb, *_, items = decode(a["body"])
        if hb:
            want += [(a["attempt_id"], i + 1, *[it[f] for f in RECORD_FIELDS]) for i, it in enumerate(items)]
    got = [tuple(r) for r in fetch.xml_page_records(spark, fetch_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def chosen_pages(tables_dir, run_id):
    """(unit, page) -> chosen attempt's decode, by latest valid requested_at (ties: greatest id)."""
    best = {}
    for a in _attempts(tables_dir):
        if a["run_id"] != run_id:
            continue
        key = (a["deal_ymd"], a["lawd_cd"], a["page_no"])
        best.setdefault(key, None)
        if a["http_status"] == 200 and a["body"] is not None:
            d = decode(a["body"])
            if d[1] and (best[key] is None or (a["requested_at"], a["attempt_id"]) > best[key][0]):
                best[key] = ((a["requested_at"], a["attempt_id"]), d)
    return best


def completeness(tables_dir, run_id):
    best = chosen_pages(tables_dir, run_id)
    units = sorted({k[:2] for k in best})
    out = {}
    for u in units:
        p1 = best.get((*u, 1))
        if p1 is None:
            out[u] = (None, None, None, None, None, False)
            continue
        total, size = p1[1][3], p1[1][4]
        pages = max(1, math.ceil(total / size))
        ok = [best.get((*u, p)) for p in range(1, pages + 1)]
        valid = sum(1 for c in ok if c is not None)
        records = sum(len(c[1][6]) for c in ok if c is not None)
        out[u] = (total, size, pages, valid, records, valid == pages and records == total)
    return out, best


@pytest.mark.parametrize("run_id", ["r20270105-0020", "r20270109-0020", "r20270109-0240"])
def test_completeness_matches_python(spark, sf01_dir, run_id):
    want, _ = completeness(sf01_dir, run_id)
    got = {(r.deal_ymd, r.lawd_cd): (r.total_count, r.page_size, r.expected_pages, r.valid_pages, r.records,
                                     r.complete)
           for r in fetch.validate_fetch_completeness(spark, sf01_dir, run_id).collect()}
    assert got == want


def test_refresh_month_matches_python_and_sql(spark, sf01_dir):
    month, run_id = "202612", refresh.DEFAULT_RUN
    status, best = completeness(sf01_dir, run_id)
    regions = pq.read_table(os.path.join(sf01_dir, "regions.parquet")).to_pylist()
    active = [r["lawd_cd"] for r in regions if r["active"]]
    rows = []
    for code in active:
        total, size, pages, _, _, complete = status[(month, code)]
        assert complete
        for p in range(1, pages + 1):
            rows += [(month, code, *[it[f] for f in RECORD_FIELDS]) for it in best[(month, code, p)][1][6]]
    con = duckdb.connect()
    cols = ", ".join(["deal_ymd", "lawd_cd", *RECORD_FIELDS])
    con.execute(f"CREATE TABLE recs ({', '.join(c + ' VARCHAR' for c in cols.split(', '))})")
    con.executemany(f"INSERT INTO recs VALUES ({', '.join('?' for _ in cols.split(', '))})", rows)
    sql = f"""WITH c AS ({sql_cleaned_select('recs', 'deal_ymd,')}),
              b AS (SELECT DISTINCT deal_ymd, {CLEANED12} FROM c)
              SELECT {CURATED9} FROM b WHERE strftime(deal_date, '%Y%m') = deal_ymd"""
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in refresh.refresh_month(spark, sf01_dir, month, run_id).collect()]
    assert len(got) == len(want) and len(got) > 0
    assert sorted(got, key=repr) == sorted(want, key=repr)


def by_page(tables_dir, run_id):
    """(unit, page) -> its attempts in the order of their requests."""
    pages = {}
    for a in sorted(_attempts(tables_dir), key=lambda a: (a["requested_at"], a["attempt_id"])):
        if a["run_id"] == run_id:
            pages.setdefault((a["deal_ymd"], a["lawd_cd"], a["page_no"]), []).append(a)
    return pages


@pytest.mark.parametrize("run_id", ["r20270105-0020", "r20270109-0240"])
def test_assembled_and_failed_pages_match_python(spark, fetch_dir, run_id):
    chosen, attempts = chosen_pages(fetch_dir, run_id), by_page(fetch_dir, run_id)
    want = {(*key, len(attempts[key]), *((c[0][1], c[1][3], c[1][4], len(c[1][6])) if c else (None,) * 4)) for key, c in chosen.items()}
    assert {tuple(r) for r in fetch.assemble_unit_pages(spark, fetch_dir, run_id).collect()} == want

    failed = {key for key, c in chosen.items() if c is None}
    report = {(r.deal_ymd, r.lawd_cd, r.page_no): r for r in fetch.fetch_failure_report(spark, fetch_dir, run_id).collect()}
    assert report.keys() == failed
    for key in failed:
        last = attempts[key][-1]
        if last["http_status"] is None:
            reason = "network"
        elif last["http_status"] != 200:
            reason = "http"
        else:
            reason = "error_envelope" if last["body"] is not None and decode(last["body"])[0] else "malformed"
        assert (report[key].attempts, report[key].last_status, report[key].reason) == (len(attempts[key]), last["http_status"], reason)


def test_run_summary_matches_python(spark, sf01_dir):
    want = {}
    for run_id in {a["run_id"] for a in _attempts(sf01_dir)}:
        own = [a for a in _attempts(sf01_dir) if a["run_id"] == run_id]
        units, chosen = completeness(sf01_dir, run_id)
        want[run_id] = (
            len(own), sum(a["http_status"] == 200 and a["body"] is not None and decode(a["body"])[1] for a in own),
            sum(a["attempt"] > 1 for a in own), len(units), sum(u[5] for u in units.values()),
            sum(c is None for c in chosen.values()), sum(u[4] for u in units.values() if u[5]))
    assert {r[0]: tuple(r)[1:] for r in fetch.fetch_run_summary(spark, sf01_dir).collect()} == want


def test_ingested_units_match_python(spark, sf01_dir):
    status, _ = completeness(sf01_dir, "r20270109-0020")
    regions = pq.read_table(os.path.join(sf01_dir, "regions.parquet")).to_pylist()
    want = {("202610", r["lawd_cd"]): status["202610", r["lawd_cd"]] for r in regions if r["active"]}
    got = {(r.deal_ymd, r.lawd_cd): (r.total_count, r.page_size, r.pages, r.pages, r.records, True)
           for r in refresh.ingest_month_pages(spark, sf01_dir).collect()}
    assert got == want


def test_change_report_compares_before_and_after(spark, sf01_dir):
    from tradeyard.plans.curate import curate_landed_month

    before = {tuple(r) for r in curate_landed_month(spark, sf01_dir, refresh.DEFAULT_MONTH).collect()}
    after = {tuple(r) for r in refresh.refresh_month(spark, sf01_dir).collect()}
    report = refresh.refresh_change_report(spark, sf01_dir).collect()
    by_change = {c: {tuple(r)[:-1] for r in report if r.change == c} for c in ("added", "removed", "kept")}
    assert by_change == {"added": after - before, "removed": before - after, "kept": before & after}
    assert len(report) == len(before | after)


def test_first_gap_is_named(spark):
    """Pages 1, 2 and 4 of 5 arrived (made up for the test)."""
    from pyspark.sql import functions as F

    from tradeyard.operators.paging import unit_completeness

    rows = [("202505", "1", p, 50 if p != 3 else None, 10, p if p != 3 else None, 10) for p in (1, 2, 3, 4)]
    pages = spark.createDataFrame(rows, "deal_ymd string, lawd_cd string, page_no int, total_count int, page_size int, attempt_id long, records int")
    check = lambda df: unit_completeness(df.withColumn("valid_at", F.current_timestamp())).first().first_bad_page
    assert check(pages) == 3 and check(pages.filter("page_no <> 3")) == 3
    assert check(pages.filter("page_no < 3")) == 3 and check(pages.filter("page_no > 1")) == 1
