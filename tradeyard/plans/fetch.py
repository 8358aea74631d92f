"""Reports over recorded fetch runs: decoded responses, chosen pages, completeness and failures.

``fetch_pages`` holds one row per HTTP attempt of a run.  Decoding parses each body once with a
declared XML schema; the page and unit checks are aggregates keyed by page or unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.operators.paging import PAGE, UNIT, assemble_pages, decode_pages, page_records, unit_completeness
from tradeyard.sources.tables import Tables

# Fetch run used by the per-run reports when none is given: a run with failed attempts and pages.
DEFAULT_RUN = "r20270105-0020"


def run_attempts(fetch_pages: DataFrame, run_id: str) -> DataFrame:
    """The decoded attempts of one run; the run filter reaches the Parquet scan."""
    return decode_pages(fetch_pages.filter(F.col("run_id") == run_id))


def decode_xml_pages_of(fetch_pages: DataFrame) -> DataFrame:
    """The decoded envelope of every recorded body."""
    decoded = decode_pages(fetch_pages.filter(F.col("body").isNotNull()))
    return decoded.select("attempt_id", "well_formed", "has_body", "result_code", "total_count",
                          "num_of_rows", "page_reported", "item_count")


def xml_page_records_of(fetch_pages: DataFrame) -> DataFrame:
    """One string row per item element of every valid response page, of every attempt."""
    return page_records(decode_pages(fetch_pages))


def assemble_unit_pages_of(fetch_pages: DataFrame, run_id: str) -> DataFrame:
    """The response that counts for each page a run requested, with its paging counts."""
    out = assemble_pages(run_attempts(fetch_pages, run_id))
    return out.select(*PAGE, "attempts", "attempt_id", "total_count", "page_size", "records")


def fetch_failure_report_of(fetch_pages: DataFrame, run_id: str) -> DataFrame:
    """Pages of a run that never got a valid response, with the cause of their last attempt."""
    out = assemble_pages(run_attempts(fetch_pages, run_id)).filter(F.col("attempt_id").isNull())
    return out.select(
        *PAGE, "attempts",
        F.col("last.http_status").alias("last_status"),
        F.col("last.requested_at").alias("last_requested_at"),
        F.col("last.reason").alias("reason"),
    )


def validate_fetch_completeness_of(fetch_pages: DataFrame, run_id: str) -> DataFrame:
    """Per unit of a run: did all pages arrive, and do the records add up to totalCount?"""
    out = unit_completeness(assemble_pages(run_attempts(fetch_pages, run_id)))
    return out.select(*UNIT, "total_count", "page_size", "expected_pages", "valid_pages", "records", "complete")


def fetch_run_summary_of(fetch_pages: DataFrame) -> DataFrame:
    """Per run: requests, valid answers, retries, units, complete units, failed pages and records.

    Attempts are counted by page, pages by unit and units by run, so every response is decoded once.
    """
    by = ("run_id",)
    pages = assemble_pages(decode_pages(fetch_pages), by, {"ok": F.col("valid"), "retries": F.col("attempt") > 1})
    pages = pages.withColumn("failed_pages", F.when(F.col("attempt_id").isNull(), 1).otherwise(0))
    units = unit_completeness(pages, by, ("attempts", "ok", "retries", "failed_pages"))
    return units.groupBy("run_id").agg(
        F.sum("attempts").alias("requests"), F.sum("ok").alias("ok"), F.sum("retries").alias("retries"),
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("complete")).alias("complete_units"),
        F.sum("failed_pages").alias("failed_pages"),
        F.coalesce(F.sum(F.when(F.col("complete"), F.col("records"))), F.lit(0)).cast("bigint").alias("records"),
    )


# Jobs over a folder of source tables.

def decode_xml_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every recorded response body into its envelope."""
    return decode_xml_pages_of(Tables(spark, tables_dir).fetch_pages)


def xml_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the records of every valid response page."""
    return xml_page_records_of(Tables(spark, tables_dir).fetch_pages)


def assemble_unit_pages(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """The chosen response and paging counts of every page of one fetch run."""
    return assemble_unit_pages_of(Tables(spark, tables_dir).fetch_pages, run_id)


def fetch_failure_report(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Pages of one fetch run with no valid response."""
    return fetch_failure_report_of(Tables(spark, tables_dir).fetch_pages, run_id)


def validate_fetch_completeness(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Completeness of every unit of one fetch run."""
    return validate_fetch_completeness_of(Tables(spark, tables_dir).fetch_pages, run_id)


def fetch_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A summary row per fetch run."""
    return fetch_run_summary_of(Tables(spark, tables_dir).fetch_pages)


