"""Property tests: page size never changes what a fetch collects; trimming is idempotent."""

from __future__ import annotations

import xml.etree.ElementTree as ET

from hypothesis import given, settings
from hypothesis import strategies as st

from tradeyard.sources import live_api


class PagingServer:
    """Serves a fixed list of made-up records in pages of the size it chooses to report."""

    def __init__(self, records: list[str], reported_size: int):
        self.records = records
        self.size = reported_size

    def __call__(self, lawd_cd, deal_ymd, page_no, rows):
        size = min(rows, self.size)
        chunk = self.records[(page_no - 1) * size: page_no * size]
        items = "".join(f"<item><aptNm>{r}</aptNm></item>" for r in chunk)
        items_el = f"<items>{items}</items>" if chunk else "<items/>"
        return 200, (f"<response><header><resultCode>000</resultCode></header><body>{items_el}"
                     f"<numOfRows>{size}</numOfRows><pageNo>{page_no}</pageNo>"
                     f"<totalCount>{len(self.records)}</totalCount></body></response>")


def collected(rows: list[dict]) -> list[str]:
    out = []
    for r in rows:
        if r["http_status"] == 200:
            out.extend(e.text for e in ET.fromstring(r["body"]).iter("aptNm"))
    return out


@settings(max_examples=60, deadline=None)
@given(n=st.integers(0, 250), requested=st.integers(1, 120), reported=st.integers(1, 120))
def test_page_size_does_not_change_the_records(n, requested, reported):
    records = [f"r{i}" for i in range(n)]
    rows = list(live_api.fetch_unit(PagingServer(records, reported), lambda s: None, "r", "202505", "11680",
                                    rows=requested))
    assert collected(rows) == records
    size = min(requested, reported)
    assert len(rows) == max(1, -(-n // size))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t가a　,0", max_size=8), min_size=1, max_size=20))
def test_trim_twice_equals_trim_once(spark, values):
    from pyspark.sql import functions as F

    from tradeyard.functions.cleaning import trim_spaces

    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(trim_spaces("v").alias("a"), trim_spaces(trim_spaces("v")).alias("b"),
                     F.col("v")).collect()
    for r in rows:
        assert r.a == r.b == r.v.strip(" ")
