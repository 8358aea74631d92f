"""Paging and retry of the API fetch, with a scripted transport (responses made up for the test)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradeyard.operators.paging import assemble_pages, decode_pages, unit_completeness
from tradeyard.plans import refresh
from tradeyard.schema import RECORD_FIELDS
from tradeyard.sources import live_api
from tradeyard.sources.workspace import new_location


def page(total, size, n_items, page_no=1):
    items = "".join(f"<item><aptNm>a{i}</aptNm><dealAmount> 1,000 </dealAmount></item>" for i in range(n_items))
    items_el = f"<items>{items}</items>" if n_items else "<items/>"
    return (f"<response><header><resultCode>000</resultCode></header><body>{items_el}"
            f"<numOfRows>{size}</numOfRows><pageNo>{page_no}</pageNo><totalCount>{total}</totalCount>"
            f"</body></response>")


class Scripted:
    """Answers each request with the next scripted response for that page."""

    def __init__(self, script):
        self.script = {k: list(v) for k, v in script.items()}
        self.calls = []

    def __call__(self, lawd_cd, deal_ymd, page_no, rows):
        self.calls.append(page_no)
        return self.script[page_no].pop(0)


@pytest.fixture
def run(spark):
    """Fetches one unit; gives the pages in the order of their requests, and the recorded attempts."""
    def fetch(script):
        requests = spark.createDataFrame([("202505", "11680")], "deal_ymd string, lawd_cd string")
        rows = live_api.record_run(requests, "r", lambda request: Scripted(script), new_location(spark, "fetched"), sleep=lambda s: None).collect()
        rows.sort(key=lambda r: (r.page_no, r.attempt))
        return [r.page_no for r in rows], rows
    return fetch


def test_empty_unit_is_one_request(run):
    calls, rows = run({1: [(200, page(0, 1000, 0))]})
    assert calls == [1] and len(rows) == 1


def test_full_page_is_one_request(run):
    assert run({1: [(200, page(1000, 1000, 1000))]})[0] == [1]


def test_one_record_over_a_page_needs_a_second_request(run):
    assert run({1: [(200, page(1001, 1000, 1000))], 2: [(200, page(1001, 1000, 1, 2))]})[0] == [1, 2]


def test_server_page_size_decides_the_page_count(run):
    assert run({p: [(200, page(1200, 500, 500 if p < 3 else 200, p))] for p in (1, 2, 3)})[0] == [1, 2, 3]


def test_later_pages_need_no_counts(run):
    """Page 1 alone says how many pages there are."""
    plain = "<response><body><items><item/></items></body></response>"
    assert run({1: [(200, page(3, 2, 2))], 2: [(200, plain)]})[0] == [1, 2]


def attempts_of(script):
    t, sleeps = Scripted(script), []
    return t, sleeps, list(live_api.fetch_page(t, sleeps.append, "202505", "11680", 1))


def test_retry_after_http_error_and_network_error():
    t, sleeps, rows = attempts_of({1: [(500, "<html/>"), (None, None), (200, page(1, 1000, 1))]})
    assert t.calls == [1, 1, 1] and sleeps == [5.0, 5.0]
    assert [r["attempt"] for r in rows] == [1, 2, 3]


def test_five_failures_stop_the_unit(run):
    t, sleeps, rows = attempts_of({1: [(500, "x")] * 6})
    assert len(rows) == 5 and len(sleeps) == 4
    assert run({1: [(500, "x")] * 6})[0] == [1] * 5


def test_error_envelope_and_malformed_xml_are_not_valid():
    bad = '<response><header><resultCode>99</resultCode></header></response>'
    t, _, rows = attempts_of({1: [(200, bad), (200, "<response><body>"), (200, page(0, 1000, 0))]})
    assert t.calls == [1, 1, 1]


def test_pages_of_one_unit_are_fetched_by_several_tasks(spark):
    """At most as many tasks as allowed request pages, and one district's pages are dealt to all of them."""
    requests = spark.createDataFrame([("202505", "11680")], "deal_ymd string, lawd_cd string")

    def connect(request):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        return lambda code, ymd, p, rows: (200, page(40, 1, 1, p).replace("<resultCode>000", f"<resultCode>{task}"))

    fetched = live_api.record_run(requests, "r", connect, new_location(spark, "fetched"), concurrency=3)
    assert fetched.count() == 40
    further = decode_pages(fetched.filter("page_no > 1")).select("result_code").distinct().count()
    assert further == 3


def _attempts_df(spark, bodies):
    rows = [("r", "202505", "11680", p, 1000, a, f"2025-06-01 00:00:{i:02d}", s, b, i)
            for i, (p, a, s, b) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "run_id string, deal_ymd string, lawd_cd string, page_no int, "
                                     "rows_requested int, attempt int, ts string, http_status int, body string, "
                                     "attempt_id bigint")
    return df.withColumn("requested_at", F.to_timestamp("ts")).drop("ts")


def test_decode_classifies_bodies(spark):
    df = _attempts_df(spark, [
        (1, 1, 500, "<html><body><h1>err</h1></body></html>"),
        (1, 2, 200, '<response><header><resultCode>99</resultCode></header></response>'),
        (1, 3, 200, "<response><body><items>"),
        (1, 4, 200, page(2, 1000, 2)),
    ])
    got = {r.attempt: r for r in decode_pages(df).collect()}
    assert got[1].well_formed and not got[1].has_body and not got[1].valid
    assert got[2].result_code == "99" and not got[2].has_body
    assert not got[3].well_formed
    assert got[4].valid and got[4].total_count == 2 and got[4].item_count == 2


def test_fewer_records_than_total_is_incomplete(spark):
    df = _attempts_df(spark, [(1, 1, 200, page(3, 2, 2)), (2, 1, 200, page(3, 2, 0, 2))])
    r = unit_completeness(assemble_pages(decode_pages(df))).collect()[0]
    assert r.expected_pages == 2 and r.valid_pages == 2 and r.records == 2 and not r.complete
    assert r.first_bad_page == 2


def test_refresh_with_incomplete_run_fails_and_writes_nothing(spark, sf01_dir):
    ws = refresh.Workspace.new(spark, "failing")
    with pytest.raises(refresh.IncompleteFetchError, match=r"district \d+, month 202612, page 1"):
        refresh.refresh_months(spark, sf01_dir, ["202612"], "r20270105-0020", ws)
    assert not os.path.exists(ws.raw_root) and not os.path.exists(ws.curated_path)


def test_refresh_twice_gives_same_rows_and_one_document_per_unit(spark, sf01_dir):
    ws = refresh.Workspace.new(spark, "twice")
    first = refresh.refresh_months(spark, sf01_dir, ["202612"], refresh.DEFAULT_RUN, ws).collect()
    second = refresh.refresh_months(spark, sf01_dir, ["202612"], refresh.DEFAULT_RUN, ws).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    unit_dirs = os.path.join(ws.raw_root, "apartment_trade", "deal_ymd=202612")
    for d in os.listdir(unit_dirs):
        files = [f for f in os.listdir(os.path.join(unit_dirs, d)) if f.startswith("part-")]
        assert len(files) == 1


def test_backfill_equals_monthly_runs(spark, sf01_dir):
    run = "r20270109-0020"
    both = refresh.refresh_months(spark, sf01_dir, ["202610", "202611"], run, refresh.Workspace.new(spark))
    oct_ = refresh.refresh_months(spark, sf01_dir, ["202610"], run, refresh.Workspace.new(spark))
    nov = refresh.refresh_months(spark, sf01_dir, ["202611"], run, refresh.Workspace.new(spark))
    assert both.exceptAll(oct_.unionByName(nov)).count() == 0
    assert oct_.unionByName(nov).exceptAll(both).count() == 0


def test_scheduled_month_is_previous_calendar_month():
    assert refresh.previous_month("2025-01-01T00:10:00Z") == "202412"
    assert refresh.previous_month("2025-03-31T23:00:00+00:00") == "202502"
    assert refresh.previous_month("2025-06-30T10:00:00Z") == "202505"


def test_new_location_is_unique(spark):
    assert new_location(spark, "x") != new_location(spark, "x")


def test_recorded_live_run_feeds_the_completeness_check(spark):
    from tradeyard.operators.paging import assemble_pages, decode_pages, unit_completeness

    scripts = {
        "11680": {1: [(500, "x"), (200, page(3, 2, 2))], 2: [(None, None), (200, page(3, 2, 1, 2))]},
        "11690": {1: [(200, page(0, 1000, 0))]},
    }

    def connect(request):
        served = {p: list(v) for p, v in scripts[request["lawd_cd"]].items()}
        return lambda code, ymd, p, rows: served[p].pop(0)

    requests = spark.createDataFrame([("202505", c) for c in scripts], "deal_ymd string, lawd_cd string")
    table = new_location(spark, "fetch-table")
    recorded = live_api.record_run(requests, "live-1", connect, table, sleep=lambda s: None, concurrency=2)
    assert recorded.count() == 5
    done = {r.lawd_cd: (r.records, r.complete) for r in
            unit_completeness(assemble_pages(decode_pages(recorded))).collect()}
    assert done == {"11680": (3, True), "11690": (0, True)}


def test_request_times_do_not_depend_on_the_session_zone(spark):
    requests = spark.createDataFrame([("202505", "11680")], "deal_ymd string, lawd_cd string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        fetched = live_api.fetch_pages(requests.withColumn("page_no", F.lit(1)), "r", lambda request: lambda *_: (200, page(0, 1000, 0)))
        age = fetched.selectExpr("unix_timestamp() - unix_timestamp(requested_at) AS age").first().age
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs(age) < 600


def test_district_that_is_no_longer_active_keeps_its_rows(spark):
    """Two districts are fetched; one leaves the active list before the next run (responses made up)."""
    tables = new_location(spark, "districts")
    trade = "<dealYear>2025</dealYear><dealMonth>5</dealMonth><dealDay>3</dealDay><sggCd>{}</sggCd><dealAmount>{}</dealAmount>"

    def connect(amount):
        def answer(code, ymd, p, rows):
            return 200, page(1, 1000, 1).replace("<aptNm>", trade.format(code, amount) + "<aptNm>").replace("<dealAmount> 1,000 </dealAmount>", "")
        return lambda request: answer

    def regions(*active):
        rows = [(code, code in active) for code in ("11680", "11690")]
        spark.createDataFrame(rows, "lawd_cd string, active boolean").write.mode("overwrite").parquet(f"{tables}/regions.parquet")

    items = "landing_id bigint, page_no int, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)
    spark.createDataFrame([], items).write.parquet(f"{tables}/trade_items.parquet")
    landings = "landing_id bigint, deal_ymd string, lawd_cd string, landed_at timestamp"
    spark.createDataFrame([], landings).write.parquet(f"{tables}/landings.parquet")
    ws = refresh.Workspace.new(spark, "districts")
    regions("11680", "11690")
    for run_id, amount in (("one", "1,000"), ("two", "2,000")):
        fetched = refresh.fetch_months(spark, tables, ["202505"], run_id, f"{tables}/fetched", connect(amount))
        rows = refresh.refresh_months(spark, tables, ["202505"], run_id, ws, fetched).collect()
        regions("11680")
    assert {(r.sgg_code, r.deal_amount) for r in rows} == {("11680", 2000), ("11690", 1000)}
