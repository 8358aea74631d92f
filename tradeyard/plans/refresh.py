"""Refresh jobs: check a fetch run's pages, land raw documents, curate and publish months.

The order of work makes a run safe to repeat and safe to stop:

1. Every unit of every requested month is checked against the fetch run first: page 1's
   ``totalCount`` and page size give the page count, each page needs a valid response, and the
   records must add up.  One incomplete unit fails the job, naming district, month and page, and
   nothing is written.
2. Each unit is landed as one raw JSON document, replacing its earlier document (dynamic partition
   overwrite by unit), so a rerun or a resumed run lands each unit exactly once.
3. Each month is curated from the freshly landed units and, for any other district, from its newest
   version in the raw zone or the landings table, deduplicated within the month and published by replacing only its own
   partition; rows dated elsewhere are set aside.

The run is one recorded earlier, or ``fetch_and_refresh_months`` requests it from the live API first.  A
fetched page may appear several times (retries, a restarted run); the latest valid response counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.operators.clean import clean_trade_records, dedup_rows, to_curated
from tradeyard.operators.current import UNIT, current_landings, items_of
from tradeyard.operators.paging import assemble_pages, decode_pages, unit_completeness, xml_text
from tradeyard.plans.curate import document_records, landed_batches, month_range, publish
from tradeyard.sources import live_api, raw_zone
from tradeyard.sources.tables import Tables
from tradeyard.sources.workspace import new_location

# Recorded fetch run and month the refresh jobs use when none is given: a run restarted part way.
DEFAULT_RUN = "r20270109-0240"
DEFAULT_MONTH = "202612"


class IncompleteFetchError(RuntimeError):
    """A unit of the fetch run is missing a page or records; nothing was written."""


@dataclass
class Workspace:
    """Where a refresh lands raw documents and publishes the curated table."""

    raw_root: str
    curated_path: str
    set_aside_path: str

    @classmethod
    def new(cls, spark: SparkSession, name: str = "refresh") -> "Workspace":
        root = new_location(spark, name)
        return cls(f"{root}/raw", f"{root}/curated", f"{root}/set_aside")


def requested_units(regions: DataFrame, months: Sequence[str]) -> DataFrame:
    """One unit per month and active district (generated per district, not joined)."""
    arr = F.array(*[F.lit(m) for m in months])
    return regions.filter(F.col("active")).select(F.explode(arr).alias("deal_ymd"), "lawd_cd")


def unit_check(fetch_pages: DataFrame, run_id: str, units: DataFrame,
               months: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Decode the run's attempts for ``units`` (all in ``months``) and check them.

    Returns ``(decoded, report)``: the decoded attempts, without the response text, and one row per
    requested unit with ``total_count, page_size, expected_pages, valid_pages, records, complete,
    first_bad_page``.  A unit the run never requested is incomplete at page 1.  The run and month
    filters reach the scan.
    """
    attempts = fetch_pages.filter((F.col("run_id") == run_id) & F.col("deal_ymd").isin(list(months)))
    decoded = decode_pages(attempts.join(units, list(UNIT), "left_semi")).drop("body")
    return decoded, unit_check_from_decoded(decoded, units)


def raise_if_incomplete(report: DataFrame, run_id: str, show: int = 20) -> None:
    """Fail if a unit is incomplete, naming district, month and page.

    All incomplete units are written to a dataset; the error gives its location, their number and the
    first ``show`` of them.
    """
    incomplete = report.filter(~F.col("complete"))
    bad = incomplete.orderBy(*UNIT).limit(show).collect()
    if bad:
        location = new_location(report.sparkSession, "incomplete-units")
        incomplete.write.parquet(location)
        total = report.sparkSession.read.parquet(location).count()
        lines = []
        for r in bad:
            if r.valid_pages is not None and r.valid_pages == r.expected_pages:
                why = f"{r.records} records, totalCount {r.total_count}"
            else:
                why = "no valid response"
            lines.append(f"district {r.lawd_cd}, month {r.deal_ymd}, page {r.first_bad_page}: {why}")
        raise IncompleteFetchError(f"fetch run {run_id} has {total} incomplete units, listed in {location}: " + "; ".join(lines))


def chosen_records(decoded: DataFrame, report: DataFrame) -> DataFrame:
    """Records of the chosen response of pages ``1..expected_pages`` of every unit in ``report``.

    One row per record: unit columns, ``page_no``, ``item_no`` and ``record`` (a string map with the
    element text trimmed of ASCII white space and blanks left out).
    """
    pages = assemble_pages(decoded).join(report.select(*UNIT, "expected_pages"), list(UNIT))
    chosen = pages.filter(F.col("page_no").between(F.lit(1), F.col("expected_pages")) &
                          F.col("attempt_id").isNotNull()).select("attempt_id")
    items = decoded.join(chosen, "attempt_id", "left_semi").select(
        *UNIT, "page_no", F.posexplode("items").alias("pos", "rec"))
    clean_rec = F.map_filter(F.transform_values("rec", lambda k, v: xml_text(v)), lambda k, v: v.isNotNull())
    return items.select(*UNIT, "page_no", (F.col("pos") + 1).cast("int").alias("item_no"),
                        clean_rec.alias("record"))


def ingest(spark: SparkSession, fetch_pages: DataFrame, regions: DataFrame, months: Sequence[str], run_id: str,
           raw_root: str) -> DataFrame:
    """Check every unit of ``months`` in the run, then land one raw document per unit.

    Fails before writing anything if a unit is incomplete.  The decoded attempts are staged once
    under the checkpoint folder, so the XML is parsed once and a lost executor does not refetch or
    reparse; the report and the landed records both come from the staged copy.
    """
    units = requested_units(regions, months)
    decoded, _ = unit_check(fetch_pages, run_id, units, months)
    staged_at = new_location(spark, "fetch-check")
    decoded.write.parquet(staged_at)
    decoded = spark.read.parquet(staged_at)
    report = unit_check_from_decoded(decoded, units)
    raise_if_incomplete(report, run_id)
    docs_units = report.select(*UNIT, "total_count", "page_size")
    raw_zone.write_documents(raw_zone.unit_documents(docs_units, chosen_records(decoded, report)), raw_root)
    return report


def unit_check_from_decoded(decoded: DataFrame, units: DataFrame) -> DataFrame:
    """The per-unit report of ``unit_check`` from already decoded attempts."""
    return units.join(unit_completeness(assemble_pages(decoded)), list(UNIT), "left").select(
        *UNIT, "total_count", "page_size", "expected_pages", "valid_pages", "records",
        F.coalesce("complete", F.lit(False)).alias("complete"),
        F.coalesce("first_bad_page", F.lit(1)).alias("first_bad_page"),
    )


def month_batches_after_landing(spark: SparkSession, t: Tables, months: Sequence[str], raw_root: str,
                                landed_units: DataFrame) -> DataFrame:
    """Deduplicated batches of ``months``: the units just landed, and other districts as they were.

    A district that is no longer requested keeps its newest version, be it a document that an earlier
    refresh left in the raw zone or a landing.
    """
    docs = raw_zone.read_documents(spark, raw_root, months)
    landings = current_landings(t.landings.filter(F.col("deal_ymd").isin(list(months)))).join(landed_units, list(UNIT), "left_anti")
    written = docs.groupBy(*UNIT).agg(F.max("landed_at").alias("document_at"))
    newer = landings.join(written, list(UNIT), "left").filter(
        F.col("document_at").isNull() | (F.col("landed_at") > F.col("document_at"))).select(*UNIT, "landing_id")
    from_docs = clean_trade_records(document_records(docs.join(newer, list(UNIT), "left_anti")), keep=UNIT)
    from_landed = clean_trade_records(items_of(newer, t.trade_items), keep=UNIT)
    return dedup_rows(from_docs.unionByName(from_landed))


def refresh_months(spark: SparkSession, tables_dir: str, months: Sequence[str], run_id: str,
                   ws: Workspace, fetch_pages: DataFrame | None = None, table: str | None = None) -> DataFrame:
    """Fetch-check, land, curate and publish ``months`` from a fetch run; returns published rows.

    The run's attempts are looked up in ``fetch_pages``, by default the source table of that name.
    ``table`` names a catalog table that is to show the published months.
    """
    t = Tables(spark, tables_dir)
    report = ingest(spark, t.fetch_pages if fetch_pages is None else fetch_pages, t.regions, months, run_id, ws.raw_root)
    batches = month_batches_after_landing(spark, t, months, ws.raw_root, report.select(*UNIT))
    return publish(spark, batches, ws.curated_path, ws.set_aside_path, months, table=table)


def fetch_months(spark: SparkSession, tables_dir: str, months: Sequence[str], run_id: str, fetch_table: str,
                 connect: Callable[[dict], live_api.Transport], units: DataFrame | None = None, **options) -> DataFrame:
    """Request every active district of ``months`` from the API and record the run in ``fetch_table``.

    ``connect`` gets each request with the columns of ``units``, which may hold more than the unit.
    """
    if units is None:
        units = requested_units(Tables(spark, tables_dir).regions, months)
    return live_api.record_run(units, run_id, connect, fetch_table, **options)


def fetch_and_refresh_months(spark: SparkSession, tables_dir: str, months: Sequence[str], run_id: str, fetch_table: str,
                             connect: Callable[[dict], live_api.Transport], ws: Workspace, table: str | None = None,
                             **options) -> DataFrame:
    """The main job: request ``months`` from the API, then check, land, curate and publish them.

    A page that fails all its attempts, or a unit with more or fewer records than it announces, fails the job
    before anything but the record of the run is written.
    """
    fetched = fetch_months(spark, tables_dir, months, run_id, fetch_table, connect, **options)
    return refresh_months(spark, tables_dir, months, run_id, ws, fetched, table)


def previous_month(run_time: str) -> str:
    """The calendar month before the UTC date of an ISO-8601 run time, as yyyyMM."""
    ts = datetime.fromisoformat(run_time.replace("Z", "+00:00"))
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc)
    y, m = (ts.year - 1, 12) if ts.month == 1 else (ts.year, ts.month - 1)
    return f"{y:04d}{m:02d}"


# Jobs over a folder of source tables.

def ingest_month_pages(spark: SparkSession, tables_dir: str, month: str = "202610",
                       run_id: str = "r20270109-0020") -> DataFrame:
    """Check and land one month of a fetch run; one row per active district's unit."""
    t = Tables(spark, tables_dir)
    report = ingest(spark, t.fetch_pages, t.regions, [month], run_id, Workspace.new(spark).raw_root)
    return report.select(*UNIT, "total_count", "page_size", F.col("expected_pages").alias("pages"), "records")


def refresh_month(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH,
                  run_id: str = DEFAULT_RUN) -> DataFrame:
    """Refresh one month from a fetch run and return its published rows."""
    return refresh_months(spark, tables_dir, [month], run_id, Workspace.new(spark))


def scheduled_daily_refresh(spark: SparkSession, tables_dir: str, run_time: str = "2027-01-09T02:40:00Z",
                            run_id: str = DEFAULT_RUN) -> DataFrame:
    """Daily entry point: refresh the calendar month before the run time's UTC date."""
    return refresh_month(spark, tables_dir, previous_month(run_time), run_id)


def backfill_months(spark: SparkSession, tables_dir: str, first: str = "202610", last: str = "202611",
                    run_id: str = "r20270109-0020") -> DataFrame:
    """Fetch-check, land and curate a range of months in one job, equal to the monthly runs."""
    return refresh_months(spark, tables_dir, month_range(first, last), run_id, Workspace.new(spark))


def refresh_change_report(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH,
                          run_id: str = DEFAULT_RUN) -> DataFrame:
    """Curated rows a refresh adds, removes and keeps against the month's current landed rows."""
    t = Tables(spark, tables_dir)
    before = to_curated(landed_batches(t.landings, t.trade_items, [month]).filter(
        F.format_string("%04d%02d", "year", "month") == F.col("deal_ymd")))
    after = refresh_month(spark, tables_dir, month, run_id)
    tagged = before.select("*", F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select("*", F.lit(0).alias("b"), F.lit(1).alias("a")))
    cols = list(before.columns)
    out = tagged.groupBy(*cols).agg(F.max("b").alias("b"), F.max("a").alias("a"))
    change = F.when((F.col("a") == 1) & (F.col("b") == 1), "kept").when(F.col("a") == 1, "added").otherwise("removed")
    return out.select(*cols, change.alias("change"))
