"""Fetch every page of each load unit from the paged public API, inside Spark tasks.

A run has two phases.  The first requests page 1 of every unit (``deal_ymd``, ``lawd_cd``) and reads from
it ``totalCount`` and the page size that the server reports.  The second requests all further pages,
``2..ceil(totalCount / pageSize)``, dealt to the tasks page by page, so the pages of one large district are
fetched side by side.  A page gets up to five attempts, five seconds apart; only HTTP 200 with a
well-formed ``response/body`` counts.  Every attempt becomes one row in the layout of the recorded fetch
table, so the same checks (completeness, failure report) and landing apply to live and recorded fetches.

The number of request partitions caps the number of concurrent requests against the API.  The
transport and the sleep are injectable: a transport is any callable
``(lawd_cd, deal_ymd, page_no, rows) -> (status or None, body or None)``; ``None`` status means a
network error.  ``connect`` gives the transport for one row of the requests.  The API key stays inside
the transport and is never written to a table or a log line.
"""

from __future__ import annotations

import time
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeyard.operators.paging import UNIT, decode_pages, expected_pages

Transport = Callable[[str, str, int, int], tuple]

API_URL = "https://apis.data.go.kr/1613000/RTMSDataSvcAptTradeDev/getRTMSDataSvcAptTradeDev"
PAGE_SIZE = 1000
ATTEMPTS = 5
RETRY_DELAY_SECONDS = 5.0
REQUEST_TIMEOUT_SECONDS = 30.0

ATTEMPT_SCHEMA = (
    "run_id string, deal_ymd string, lawd_cd string, page_no int, rows_requested int, attempt int, "
    "requested_at timestamp, http_status int, body string"
)


def http_transport(service_key: str, url: str = API_URL, timeout: float = REQUEST_TIMEOUT_SECONDS) -> Transport:
    """A transport calling the live API with the standard query parameters."""
    import requests

    def call(lawd_cd: str, deal_ymd: str, page_no: int, rows: int) -> tuple:
        params = {"LAWD_CD": lawd_cd, "DEAL_YMD": deal_ymd, "serviceKey": service_key,
                  "pageNo": page_no, "numOfRows": rows}
        try:
            r = requests.get(url, params=params, timeout=timeout)
        except requests.exceptions.RequestException:
            return None, None
        return r.status_code, r.text

    return call


def is_valid(status: int | None, body: str | None) -> bool:
    """Whether a response is HTTP 200 with well-formed XML that has a ``response/body``."""
    if status != 200 or not body:
        return False
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return False
    return root.tag == "response" and root.find("body") is not None


def fetch_page(transport: Transport, sleep: Callable[[float], None], deal_ymd: str, lawd_cd: str, page_no: int,
               rows: int = PAGE_SIZE, attempts: int = ATTEMPTS, delay: float = RETRY_DELAY_SECONDS,
               clock: Callable[[], datetime] = partial(datetime.now, timezone.utc)) -> Iterator[dict]:
    """Every attempt to fetch one page, up to the first valid response."""
    for attempt in range(1, attempts + 1):
        at = clock()
        status, body = transport(lawd_cd, deal_ymd, page_no, rows)
        yield {"deal_ymd": deal_ymd, "lawd_cd": lawd_cd, "page_no": page_no, "rows_requested": rows, "attempt": attempt,
               "requested_at": at, "http_status": status, "body": body}
        if is_valid(status, body):
            return
        if attempt < attempts:
            sleep(delay)


def fetch_unit(transport: Transport, sleep: Callable[[float], None], run_id: str, deal_ymd: str, lawd_cd: str,
               rows: int = PAGE_SIZE, **options) -> Iterator[dict]:
    """Every attempt of every page of one unit, in order.  Stops at the first page that fails all attempts."""
    page, pages = 1, 1
    while page <= pages:
        for attempt in fetch_page(transport, sleep, deal_ymd, lawd_cd, page, rows, **options):
            yield {"run_id": run_id, **attempt}
        if not is_valid(attempt["http_status"], attempt["body"]):
            return
        if page == 1:
            body = ET.fromstring(attempt["body"]).find("body")
            total, size = (int(body.findtext(name) or 0) for name in ("totalCount", "numOfRows"))
            pages = -(-total // size) if size > 0 else 1
        page += 1


def fetch_pages(pages: DataFrame, run_id: str, connect: Callable[[dict], Transport],
                sleep: Callable[[float], None] = time.sleep, rows: int = PAGE_SIZE, concurrency: int = 8) -> DataFrame:
    """Fetch every row of ``pages`` (``deal_ymd, lawd_cd, page_no``) on the executors.

    Returns one row per attempt (``ATTEMPT_SCHEMA``).  ``concurrency`` request partitions bound the
    parallel load on the API.  Materialize the result once (write it) before using it: every action on a
    lazy plan would call the API again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for request in pdf.to_dict("records"):
                for attempt in fetch_page(connect(request), sleep, request["deal_ymd"], request["lawd_cd"], request["page_no"], rows):
                    yield pd.DataFrame([{"run_id": run_id, **attempt}])

    return pages.repartition(concurrency).mapInPandas(run, ATTEMPT_SCHEMA)


def record_run(units: DataFrame, run_id: str, connect: Callable[[dict], Transport], table_path: str, **options) -> DataFrame:
    """Fetch all pages of ``units`` and record every attempt in the fetch table at ``table_path``.

    The table is partitioned by ``run_id``; recording a run anew replaces only that run.  Each phase is written
    once and read back, so checking and landing read recorded responses and never call the API again; a
    lost executor recomputes from the recording, not from the API.  ``attempt_id`` is a hash of run, unit,
    page and attempt number, stable across reruns.  ``options`` are those of ``fetch_pages``.
    """
    ids = F.xxhash64("run_id", *UNIT, "page_no", "attempt")
    spark = units.sparkSession

    def record(pages: DataFrame, mode: str) -> DataFrame:
        attempts = fetch_pages(pages, run_id, connect, **options).withColumn("attempt_id", ids)
        attempts.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(table_path)
        return spark.read.schema("attempt_id bigint, " + ATTEMPT_SCHEMA).parquet(table_path).filter(F.col("run_id") == run_id)

    first = record(units.withColumn("page_no", F.lit(1)), "overwrite")
    counts = decode_pages(first).filter("valid").select(*UNIT, expected_pages("total_count", "num_of_rows").alias("_pages"))
    further = units.join(counts.filter("_pages > 1"), list(UNIT)).withColumn("page_no", F.explode(F.sequence(F.lit(2), "_pages")))
    return record(further.drop("_pages"), "append")
