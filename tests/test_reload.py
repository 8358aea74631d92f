"""Reload sequences on a two-month landed zone (records made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tradeyard.plans.curate import landed_batches, publish
from tradeyard.schema import RECORD_FIELDS
from tradeyard.sources import curated as sink
from tradeyard.sources.workspace import new_location

ITEM_SCHEMA = "landing_id bigint, page_no int, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)
LANDING_SCHEMA = "landing_id bigint, deal_ymd string, lawd_cd string, landed_at timestamp"


def item(lid, day, month, name, amount):
    d = {f: None for f in RECORD_FIELDS}
    d.update(dealYear="2025", dealMonth=str(month), dealDay=str(day), aptNm=name, dealAmount=amount,
             excluUseAr="59.9", floor="3", sggCd="11680", umdNm="동")
    return (lid, 1, *[d[f] for f in RECORD_FIELDS])


class Zone:
    def __init__(self, spark):
        self.spark = spark
        self.landings = []
        self.items = []
        self.out = new_location(spark, "reload")

    def land(self, lid, ymd, code, day_of_june, rows):
        self.landings.append((lid, ymd, code, dt.datetime(2025, 6, day_of_june)))
        self.items.extend(rows)

    def publish(self, months, **kw):
        l_df = self.spark.createDataFrame(self.landings, LANDING_SCHEMA)
        i_df = self.spark.createDataFrame(self.items, ITEM_SCHEMA)
        return publish(self.spark, landed_batches(l_df, i_df, months), f"{self.out}/t", f"{self.out}/a",
                       months, **kw)

    def table(self):
        return sorted((r.month, r.apt_name, r.deal_amount) for r in sink.read_curated(self.spark, f"{self.out}/t").collect())


@pytest.fixture
def zone(spark):
    z = Zone(spark)
    z.land(1, "202504", "11680", 1, [item(1, 3, 4, "a", "1,000")])
    z.land(2, "202505", "11680", 1, [item(2, 3, 5, "m1", "2,000"), item(2, 4, 5, "m2", "3,000")])
    z.land(3, "202505", "11690", 1, [item(3, 5, 5, "n1", "4,000")])
    z.publish(["202504", "202505"])
    return z


def test_reload_unchanged_gives_same_rows(zone):
    before = zone.table()
    zone.publish(["202505"])
    assert zone.table() == before


def test_reload_with_change_add_and_withdrawal(zone):
    zone.land(4, "202505", "11680", 5, [item(4, 3, 5, "m1", "2,500"), item(4, 9, 5, "m3", "1,000")])
    zone.publish(["202505"])
    assert zone.table() == [(4, "a", 1000), (5, "m1", 2500), (5, "m3", 1000), (5, "n1", 4000)]


def test_reload_with_an_empty_region(zone):
    zone.land(5, "202505", "11690", 6, [])
    zone.publish(["202505"])
    assert zone.table() == [(4, "a", 1000), (5, "m1", 2000), (5, "m2", 3000)]


def test_stray_april_row_does_not_touch_april(zone):
    zone.land(6, "202505", "11680", 7, [item(6, 3, 5, "m1", "2,000"), item(6, 4, 5, "m2", "3,000"),
                                        item(6, 28, 4, "stray", "9,000")])
    zone.publish(["202505"])
    assert (4, "stray", 9000) not in zone.table() and (4, "a", 1000) in zone.table()
    aside = zone.spark.read.parquet(f"{zone.out}/a").filter(F.col("apt_name") == "stray").count()
    assert aside == 1


def test_empty_month_needs_clear(zone):
    zone.land(7, "202505", "11680", 8, [])
    zone.land(8, "202505", "11690", 8, [])
    with pytest.raises(RuntimeError, match="202505"):
        zone.publish(["202505"])
    assert (5, "m1", 2000) in zone.table()


def test_clearing_removes_the_month_its_strays_and_its_sql_partition(zone):
    zone.land(6, "202505", "11680", 7, [item(6, 3, 5, "m1", "2,000"), item(6, 28, 4, "stray", "9,000")])
    table = f"reload_{uuid.uuid4().hex}"
    zone.publish(["202505"], table=table)
    assert zone.spark.read.parquet(f"{zone.out}/a").count() == 1
    zone.land(7, "202505", "11680", 8, [])
    zone.land(8, "202505", "11690", 8, [])
    assert zone.publish(["202505"], allow_clear=True, table=table).count() == 0
    assert zone.table() == [(4, "a", 1000)]
    assert [r.partition for r in zone.spark.sql(f"SHOW PARTITIONS {table}").collect()] == ["year=2025/month=4"]
    assert not os.path.exists(f"{zone.out}/t/year=2025/month=5") and not os.path.exists(f"{zone.out}/a/deal_ymd=202505")
    zone.land(9, "202506", "11680", 9, [item(9, 1, 6, "j", "5,000")])
    zone.publish(["202506"], table=table)
    assert zone.spark.table(table).where("month = 6").count() == 1


def test_stream_empties_a_month_whose_units_all_reload_empty(spark):
    """Two landings of one unit arrive; the later one is empty, so the month disappears."""
    import datetime as dt

    from tradeyard.streaming import landings as landing_stream

    loc = new_location(spark, "empty-stream")
    first = [(1, "202505", "11680", dt.datetime(2025, 6, 1), *item(1, 3, 5, "m1", "2,000")[1:])]
    schema = landing_stream.ARRIVAL_SCHEMA
    spark.createDataFrame(first, schema).write.mode("append").parquet(f"{loc}/src")
    paths = landing_stream.LandingStreamPaths(f"{loc}/log", f"{loc}/cur", f"{loc}/aside", f"{loc}/sales", f"{loc}/ck")
    landing_stream.start(spark, f"{loc}/src", paths).awaitTermination()
    assert landing_stream.read_curated(spark, paths).count() == 1
    empty = [(2, "202505", "11680", dt.datetime(2025, 6, 9), None) + (None,) * len(RECORD_FIELDS)]
    spark.createDataFrame(empty, schema).write.mode("append").parquet(f"{loc}/src")
    landing_stream.start(spark, f"{loc}/src", paths).awaitTermination()
    assert landing_stream.read_curated(spark, paths).count() == 0
    assert landing_stream.read_sales(spark, paths).count() == 0
