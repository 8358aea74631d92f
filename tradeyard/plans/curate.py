"""Curation: turn raw month batches into the published curated table.

A *month batch* is every record of the current version of each unit of one month (``deal_ymd``).
Records are cleaned, deduplicated within their batch on the twelve cleaned columns, and the date parts
are dropped.  The month guard then publishes only rows dated inside the batch month; rows dated in
another month or undated are set aside under ``deal_ymd`` so they can never replace another month.

Two raw forms feed curation: the landed zone (``landings`` + ``trade_items``) and raw JSON documents
(the ``raw_docs`` table or files of the raw zone, both ``path, doc`` text).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.operators.clean import clean_trade_records, dedup_rows
from tradeyard.operators.current import UNIT, current_cleaned, flag_current
from tradeyard.operators.nested import explode_records, fail_on_corrupt, parse_documents
from tradeyard.plans.sql_parts import CLEANED12, CURATED9, CURRENT_ITEMS_CTE, curated_history_cte, raw_doc_records_cte, sql_cleaned_select
from tradeyard.schema import CURATED_COLUMNS
from tradeyard.sources import curated as sink
from tradeyard.sources import raw_zone
from tradeyard.sources.tables import Tables, table_path
from tradeyard.sources.workspace import new_location

# First and last month of the curated history, as yyyyMM.
HISTORY_START, HISTORY_END = "201901", "202612"


def landed_batches(landings: DataFrame, items: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated month batches of the landed zone: ``deal_ymd`` plus the twelve cleaned columns."""
    cleaned = current_cleaned(landings, items, list(months) if months is not None else None)
    return dedup_rows(cleaned)


def current_documents(docs: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """The current document of every unit (latest ``landed_at``, ties: greatest ``doc_id``).

    The rows keep a ``current`` column (always true here).  A later corruption check names that
    column, so it cannot be evaluated below the choice of the current version and fire on a
    superseded copy.
    """
    if months is not None:
        docs = docs.filter(F.col("deal_ymd").isin(list(months)))
    return flag_current(docs, "doc_id").filter(F.col("current"))


def document_records(docs: DataFrame, strict: bool = True) -> DataFrame:
    """Records of the given documents, one string row per record, with ``deal_ymd``, ``lawd_cd``,
    ``item_no`` and the sixteen raw fields.  With ``strict``, a corrupt document that is current
    (``current`` column, true when absent) fails the job and the error names its path."""
    if "current" not in docs.columns:
        docs = docs.withColumn("current", F.lit(True))
    parsed = parse_documents(docs)
    if strict:
        parsed = fail_on_corrupt(parsed)
    else:
        parsed = parsed.filter(~F.col("corrupt"))
    return explode_records(parsed)


def document_batches(docs: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated month batches of raw documents; fails on a corrupt current document."""
    records = document_records(current_documents(docs, months))
    return dedup_rows(clean_trade_records(records, keep=UNIT))


def guarded(batches: DataFrame) -> DataFrame:
    """Rows a publication may write: dated inside their batch month, with the curated columns."""
    return batches.filter(sink.in_months([], "deal_ymd")).select(*CURATED_COLUMNS)


def set_aside(batches: DataFrame) -> DataFrame:
    """Rows a publication must not write: dated outside the batch month, or undated."""
    return batches.filter(~sink.in_months([], "deal_ymd")).select("deal_ymd", *CURATED_COLUMNS)


def publish(spark: SparkSession, batches: DataFrame, curated_path: str, set_aside_path: str,
            months: Sequence[str], allow_clear: bool = False, table: str | None = None) -> DataFrame:
    """Publish month batches: replace the partitions of ``months``, and their set-aside rows.

    The batches are first written to a staging table under the checkpoint folder.  That cuts the
    lineage (a lost executor recomputes from the staged files, not from the raw zone) and lets both
    outputs come from one computation.  A requested month with no publishable rows fails the job
    unless ``allow_clear`` is set, which empties it.  ``table`` names a catalog table over the curated
    location that is to show the new state.  Returns the published rows of ``months``, read back.
    """
    staging = new_location(spark, "curate-staging")
    batches.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    if not allow_clear:
        present = {r.deal_ymd for r in guarded_months(staged).collect()}
        empty = sorted(set(months) - present)
        if empty:
            raise RuntimeError(f"no rows to publish for month(s) {', '.join(empty)}; "
                               "pass allow_clear=True to clear them")
    sink.replace_partitions(guarded(staged), curated_path, sink.PARTITIONS, sink.month_partitions(months))
    sink.replace_partitions(set_aside(staged), set_aside_path, ("deal_ymd",), [(m,) for m in months])
    if table:
        sink.refresh_table(spark, table, curated_path)
    return read_published(spark, curated_path, months)


def guarded_months(staged: DataFrame) -> DataFrame:
    """The distinct batch months that have at least one publishable row (one row per month)."""
    return staged.filter(sink.in_months([], "deal_ymd")).select("deal_ymd").distinct()


def read_published(spark: SparkSession, curated_path: str, months: Sequence[str]) -> DataFrame:
    """The curated rows of ``months``; the filter prunes partitions at the scan."""
    cond = F.lit(False)
    for m in months:
        cond = cond | ((F.col("year") == int(m[:4])) & (F.col("month") == int(m[4:])))
    return sink.read_curated(spark, curated_path).filter(cond)


def month_range(first: str, last: str) -> list[str]:
    """Every month from ``first`` to ``last`` inclusive, as yyyyMM strings."""
    y, m = int(first[:4]), int(first[4:])
    out = []
    while f"{y:04d}{m:02d}" <= last:
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def history_batches(t: Tables) -> DataFrame:
    """Deduplicated batches of every month of both raw forms: raw documents, then the landed zone."""
    return document_batches(t.raw_docs).unionByName(landed_batches(t.landings, t.trade_items))


def curated_history(t: Tables) -> DataFrame:
    """The curated table rebuilt from the whole raw zone (lazy; nothing is written)."""
    return guarded(history_batches(t))


# Curated tables materialized in this process, by source fingerprint.
_MATERIALIZED: dict[tuple[str, str], str] = {}


def source_fingerprint(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> str:
    """A digest of the source files (path, size, modification time); only file metadata is listed."""
    files = spark.read.format("binaryFile").load([table_path(tables_dir, n) for n in names])
    each = F.xxhash64("path", "length", "modificationTime")
    return "-".join(map(str, files.agg(F.count("*"), F.bit_xor(each), F.sum("length")).first()))


def curated_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table of ``tables_dir``, as reports read it (see ``curated_table_path``)."""
    return sink.read_curated(spark, curated_table_path(spark, tables_dir))


def curated_table_path(spark: SparkSession, tables_dir: str) -> str:
    """Location of the curated table of ``tables_dir``.

    Reports run on the published curated table, never on the raw zone.  When the table has not been
    published for these exact source files yet in this application, it is rebuilt once (every month
    of both raw forms) under the checkpoint folder, and later reports read the written table.
    """
    key = (spark.sparkContext.applicationId,
           source_fingerprint(spark, tables_dir, ("raw_docs", "landings", "trade_items")))
    path = _MATERIALIZED.get(key)
    if path is not None and not _readable(spark, path):
        path = None
    if path is None:
        out = new_location(spark, "curated")
        publish(spark, history_batches(Tables(spark, tables_dir)), f"{out}/table", f"{out}/set_aside",
                month_range(HISTORY_START, HISTORY_END), allow_clear=True)
        path = _MATERIALIZED[key] = f"{out}/table"
    return path


def _readable(spark: SparkSession, path: str) -> bool:
    """Whether a table location still lists (scratch folders may be cleaned between jobs)."""
    try:
        sink.read_curated(spark, path)
    except AnalysisException:
        return False
    return True


# Jobs over a folder of source tables.  Each writes under a new location in the checkpoint folder
# and returns what it published, read back.

def curate_landed_month(spark: SparkSession, tables_dir: str, month: str = "202505") -> DataFrame:
    """Curate one month of the landed zone: current landing per unit, clean, deduplicate, publish."""
    t = Tables(spark, tables_dir)
    out = new_location(spark, "curated")
    return publish(spark, landed_batches(t.landings, t.trade_items, [month]), f"{out}/table",
                   f"{out}/set_aside", [month])


def curate_month(spark: SparkSession, tables_dir: str, month: str = "202003") -> DataFrame:
    """Curate one month of raw JSON documents and publish it; a corrupt current document fails."""
    t = Tables(spark, tables_dir)
    out = new_location(spark, "curated")
    return publish(spark, document_batches(t.raw_docs, [month]), f"{out}/table", f"{out}/set_aside", [month])


def curate_raw_files(spark: SparkSession, raw_root: str, months: Sequence[str], curated_path: str,
                     set_aside_path: str, table: str | None = None) -> DataFrame:
    """Curate and publish months straight from the JSON files of a raw zone, whoever wrote them."""
    records = document_records(raw_zone.read_documents(spark, raw_root, months))
    batches = dedup_rows(clean_trade_records(records, keep=UNIT))
    return publish(spark, batches, curated_path, set_aside_path, months, table=table)


def rebuild_curated_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole curated table, every month of both raw forms, and read it back."""
    t = Tables(spark, tables_dir)
    out = new_location(spark, "curated")
    publish(spark, history_batches(t), f"{out}/table", f"{out}/set_aside",
            month_range(HISTORY_START, HISTORY_END), allow_clear=True)
    return sink.read_curated(spark, f"{out}/table")


def month_guard_set_aside(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every landed month that publication must not write, written to a side dataset."""
    t = Tables(spark, tables_dir)
    out = new_location(spark, "set-aside")
    sink.write_partitioned(set_aside(landed_batches(t.landings, t.trade_items)), out, ("deal_ymd",))
    return sink.read_partitioned(spark, out, "deal_ymd string, " + _curated_ddl()).select(
        "deal_ymd", *CURATED_COLUMNS)


def _curated_ddl() -> str:
    from tradeyard.schema import CURATED_SCHEMA
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CURATED_SCHEMA.fields)


# DuckDB SQL stating what the jobs above return; the tests compare with it.

CURATE_LANDED_MONTH_SQL = f"""WITH {CURRENT_ITEMS_CTE},
c AS ({sql_cleaned_select("(SELECT * FROM cur_items WHERE deal_ymd = '202505')", 'deal_ymd,')}),
b AS (SELECT DISTINCT deal_ymd, {CLEANED12} FROM c)
SELECT {CURATED9} FROM b WHERE deal_date IS NOT NULL AND strftime(deal_date, '%Y%m') = deal_ymd"""

CURATE_MONTH_SQL = f"""WITH {raw_doc_records_cte("deal_ymd = '202003'")},
c AS ({sql_cleaned_select('doc_records', 'deal_ymd,')}),
b AS (SELECT DISTINCT deal_ymd, {CLEANED12} FROM c)
SELECT {CURATED9} FROM b WHERE deal_date IS NOT NULL AND strftime(deal_date, '%Y%m') = deal_ymd"""

REBUILD_CURATED_HISTORY_SQL = f"WITH {curated_history_cte()} SELECT * FROM curated"

MONTH_GUARD_SET_ASIDE_SQL = f"""WITH {CURRENT_ITEMS_CTE},
c AS ({sql_cleaned_select('cur_items', 'deal_ymd,')}),
b AS (SELECT DISTINCT deal_ymd, {CLEANED12} FROM c)
SELECT deal_ymd, {CURATED9} FROM b WHERE deal_date IS NULL OR strftime(deal_date, '%Y%m') <> deal_ymd"""
