"""Quality and lineage reports over the raw zone.

These reports answer operational questions: which version of a unit is current, which landings are
incomplete or corrupt, how much cleaning and deduplication change a month, which fields are null, and
what a reload changed.  Every report is an aggregate keyed by unit, landing, month or field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeyard.functions import cleaning as fn
from tradeyard.operators.clean import clean_trade_records
from tradeyard.operators.current import UNIT, current_cleaned, current_items, current_landings, current_versions, flag_current
from tradeyard.operators.nested import parse_documents
from tradeyard.plans.curate import current_documents, document_records, month_range
from tradeyard.plans.sql_parts import (
    CLEANED12,
    CURATED9,
    CURRENT_ITEMS_CTE,
    RECORD_FIELD_LIST,
    raw_doc_records_cte,
    sql_amount,
    sql_blank_to_null,
    sql_cleaned_select,
    sql_date,
    sql_decimal,
    sql_int,
)
from tradeyard.schema import CLEANED_COLUMNS, CURATED_COLUMNS, RECORD_FIELDS
from tradeyard.sources.tables import Tables
from tradeyard.sources.workspace import new_location

NULL_PROFILE_COLUMNS: tuple[str, ...] = (
    "apt_name", "deal_amount", "exclusive_area", "floor_no", "sgg_code", "umd_name", "deal_date")


def field_null_profile_of(landings: DataFrame, items: DataFrame) -> DataFrame:
    """Per month batch, the number of rows and of nulls in each cleaned curated field."""
    cleaned = current_cleaned(landings, items)
    return cleaned.groupBy("deal_ymd").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in NULL_PROFILE_COLUMNS],
    )


def duplicate_summary_of(landings: DataFrame, items: DataFrame) -> DataFrame:
    """Per month batch: raw rows, exact raw repeats, distinct rows after cleaning and rows removed.

    Records are counted by their raw fields, these counts by the cleaned fields that they lead to, and those by
    month.  Each step only combines the rows of the one before, so the records are read once.
    """
    per_raw = current_items(landings, items).groupBy("deal_ymd", *RECORD_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    cleaned = clean_trade_records(per_raw, keep=("deal_ymd", "n"))
    per_clean = cleaned.groupBy("deal_ymd", *CLEANED_COLUMNS).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_raw"))
    months = per_clean.groupBy("deal_ymd").agg(
        F.sum("n").alias("raw_rows"), F.sum("distinct_raw").alias("distinct_raw"), F.count(F.lit(1)).alias("after_clean"))
    return months.select(
        "deal_ymd", "raw_rows",
        (F.col("raw_rows") - F.col("distinct_raw")).alias("exact_repeats"),
        "after_clean",
        (F.col("raw_rows") - F.col("after_clean")).alias("removed"),
    )


def cancellation_rate_by_month_of(landings: DataFrame, items: DataFrame) -> DataFrame:
    """Per month batch of the current raw zone, the share of records marked as cancelled."""
    raw = current_items(landings, items)
    out = raw.groupBy("deal_ymd").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fn.is_cancelled("cdealType")).alias("cancelled"))
    return out.withColumn("rate", F.col("cancelled") / F.col("rows"))


def cancelled_trades_of(landings: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct cancelled trades of the current raw zone, with their cancel date."""
    raw = current_items(landings, items).filter(fn.is_cancelled("cdealType"))
    cleaned = clean_trade_records(raw, keep=("deal_ymd", "cdealDay"))
    return cleaned.select(
        "deal_ymd", *CURATED_COLUMNS, fn.cancel_date("cdealDay").alias("cancel_date")).distinct()


def month_freshness_of(landings: DataFrame) -> DataFrame:
    """Per month: units, landings, reloads, first and last landing and the longest lag in days.

    The lag is counted in whole UTC days from the first day of the following month.
    """
    agg = landings.groupBy("deal_ymd").agg(
        F.count_distinct("lawd_cd").alias("units"),
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    month_start = F.to_date(F.col("deal_ymd"), "yyyyMM")
    next_start_micros = F.unix_date(F.add_months(month_start, 1)).cast("bigint") * F.lit(86_400_000_000)
    lag = F.floor((F.unix_micros("last_landed_at") - next_start_micros) / F.lit(86_400_000_000))
    return agg.select(
        "deal_ymd", "units", "landings", (F.col("landings") - F.col("units")).alias("reloads"),
        "first_landed_at", "last_landed_at", lag.cast("int").alias("max_lag_days"),
    )


def unit_coverage_of(landings: DataFrame, items: DataFrame, regions: DataFrame,
                     first: str = "202101", last: str = "202612") -> DataFrame:
    """Whether the raw zone holds each (month, active district) unit: missing, empty or loaded.

    The grid is generated per district (an array of months exploded), not by a join.
    """
    months = F.array(*[F.lit(m) for m in month_range(first, last)])
    grid = regions.filter(F.col("active")).select(F.explode(months).alias("deal_ymd"), "lawd_cd")
    cur = current_landings(landings)
    counts = items.groupBy("landing_id").agg(F.count(F.lit(1)).alias("items"))
    cur = cur.join(counts, "landing_id", "left")
    out = grid.join(cur, list(UNIT), "left")
    status = (F.when(F.col("landing_id").isNull(), "missing")
              .when(F.coalesce(F.col("items"), F.lit(0)) == 0, "empty").otherwise("loaded"))
    return out.select(
        *UNIT,
        F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("landings"),
        status.alias("status"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
    )


def inactive_region_landings_of(landings: DataFrame, regions: DataFrame) -> DataFrame:
    """Districts in the raw zone that are not in the active load list."""
    agg = landings.groupBy("lawd_cd").agg(
        F.count(F.lit(1)).alias("landings"),
        F.max("deal_ymd").alias("last_ymd"),
        F.max("landed_at").alias("last_landed_at"),
    )
    known = regions.select("lawd_cd", F.col("active").alias("_active"))
    out = agg.join(known, "lawd_cd", "left")
    out = out.filter(~F.coalesce(F.col("_active"), F.lit(False)))
    return out.select("lawd_cd", F.col("_active").isNotNull().alias("in_regions"), "landings", "last_ymd",
                      "last_landed_at")


def latest_landing_per_unit_of(landings: DataFrame, items: DataFrame) -> DataFrame:
    """The current landing of each unit with its version count, item count and totalCount."""
    cur = current_versions(landings, "landing_id", ("total_count",))
    counts = items.groupBy("landing_id").agg(F.count(F.lit(1)).alias("items"))
    out = cur.join(counts, "landing_id", "left")
    return out.select(
        *UNIT, "landing_id", "landed_at", "versions",
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
        fn.parse_int("total_count").alias("total_count"),
    )


def validate_landing_counts_of(landings: DataFrame, items: DataFrame) -> DataFrame:
    """Landings whose record count differs from the totalCount they report, or whose totalCount is
    not an integer -- for example landings that kept only their last page."""
    stats = items.groupBy("landing_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("page_no").alias("pages"),
        F.max("page_no").alias("max_page"),
    )
    flagged = flag_current(landings, "landing_id")
    out = flagged.join(stats, "landing_id", "left").select(
        "landing_id", *UNIT,
        fn.parse_int("total_count").alias("total_count"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
        F.col("max_page").cast("int").alias("max_page"),
        "current",
    )
    return out.filter(F.col("total_count").isNull() | (F.col("items") != F.col("total_count")))


def landing_revision_diff_of(landings: DataFrame, items: DataFrame) -> DataFrame:
    """For each reload of a unit, the distinct cleaned records added, withdrawn and kept against
    the landing just before it.

    Each landing's rows are tagged once as the newer side of its own pair and once as the older side
    of the next landing's pair; one grouping over (pair, row), partial before the shuffle, both
    removes repeats and classifies every distinct row.
    No join between the two landings' rows is needed, so a hot unit never multiplies rows.
    """
    order = Window.partitionBy(*UNIT).orderBy("landed_at", "landing_id")
    seq = landings.select("landing_id", *UNIT, "landed_at").withColumns({
        "prev_landing_id": F.lag("landing_id").over(order),
        "next_landing_id": F.lead("landing_id").over(order),
    })
    pairs = seq.filter(F.col("prev_landing_id").isNotNull()).select("landing_id", "prev_landing_id", *UNIT)
    cleaned = clean_trade_records(items, keep=("landing_id",)).select("landing_id", *CLEANED_COLUMNS)
    sides = F.array(
        F.struct(F.when(F.col("prev_landing_id").isNotNull(), F.col("landing_id")).alias("pair"), F.lit(1).alias("new"), F.lit(0).alias("old")),
        F.struct(F.col("next_landing_id").alias("pair"), F.lit(0).alias("new"), F.lit(1).alias("old")))
    links = seq.select("landing_id", F.inline(sides)).filter(F.col("pair").isNotNull())
    rows = cleaned.join(links, "landing_id").groupBy("pair", *CLEANED_COLUMNS).agg(
        F.max("new").alias("new"), F.max("old").alias("old"))
    per_pair = rows.groupBy("pair").agg(
        F.count_if((F.col("new") == 1) & (F.col("old") == 0)).alias("added"),
        F.count_if((F.col("new") == 0) & (F.col("old") == 1)).alias("removed"),
        F.count_if((F.col("new") == 1) & (F.col("old") == 1)).alias("kept"),
    )
    out = pairs.join(per_pair, pairs["landing_id"] == per_pair["pair"], "left")
    return out.select(
        "landing_id", "prev_landing_id", *UNIT,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "kept")],
    )


def strict_failure_flags(raw: DataFrame) -> DataFrame:
    """Flags telling which present raw values a strict run would reject; blanks never count."""

    def present(c: str):
        return fn.blank_to_null(c).isNotNull()

    y, m, d = fn.parse_int("dealYear"), fn.parse_int("dealMonth"), fn.parse_int("dealDay")
    all_parts = present("dealYear") & present("dealMonth") & present("dealDay")
    return raw.select(
        "*",
        (present("dealAmount") & fn.parse_amount("dealAmount").isNull()).alias("bad_amount"),
        (present("excluUseAr") & fn.parse_decimal("excluUseAr").isNull()).alias("bad_area"),
        (present("floor") & fn.parse_int("floor").isNull()).alias("bad_floor"),
        (all_parts & fn.contract_date(y, m, d).isNull()).alias("bad_date"),
    )


def quarantine_strict_failures_of(landings: DataFrame, items: DataFrame) -> DataFrame:
    """Records of current landings with at least one value a strict run would reject, raw fields included."""
    flagged = strict_failure_flags(current_items(landings, items))
    flags = ["bad_amount", "bad_area", "bad_floor", "bad_date"]
    any_flag = F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2]) | F.col(flags[3])
    return flagged.filter(any_flag).select("landing_id", "page_no", *flags, *UNIT, *RECORD_FIELDS)


def normalize_items_of(docs: DataFrame) -> DataFrame:
    """Classify each raw document's record list as none, one or many (or corrupt) and count it."""
    parsed = parse_documents(flag_current(docs, "doc_id"))
    return parsed.select(
        "doc_id", "shape", F.col("item_count").cast("int"), "total_count", "current")


def detect_corrupt_documents_of(docs: DataFrame) -> DataFrame:
    """Raw documents that are not valid JSON and whether a later document replaced them."""
    parsed = parse_documents(flag_current(docs, "doc_id")).filter(F.col("corrupt"))
    return parsed.select("doc_id", *UNIT, "path", "landed_at", (~F.col("current")).alias("superseded"))


def raw_field_inventory_of(docs: DataFrame) -> DataFrame:
    """Record field names found in valid raw documents, current or not, with document and record
    counts.  Counting per (field, document) first keeps the aggregate partial."""
    parsed = parse_documents(docs).filter(~F.col("corrupt"))
    keys = parsed.select("doc_id", F.explode("records").alias("r")).select(
        "doc_id", F.explode(F.map_keys("r")).alias("field"))
    per_doc = keys.groupBy("field", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("field").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n").alias("records"))


def scan_raw_month_of(docs: DataFrame, month: str) -> DataFrame:
    """One raw string row per record of the current documents of ``month``; a corrupt current
    document fails the job, naming its path."""
    return document_records(current_documents(docs, [month]))


def previous_month_key_of(landings: DataFrame) -> DataFrame:
    """For each landing, the calendar month before its UTC landing date, as yyyyMM."""
    return landings.select("landing_id", fn.previous_month_key("landed_at").alias("prev_ymd"))


def request_grid_of(regions: DataFrame, first: str, last: str) -> DataFrame:
    """One load unit per month of ``first..last`` and per active district."""
    if first > last:
        raise ValueError(f"empty month range {first}..{last}")
    months = F.array(*[F.lit(m) for m in month_range(first, last)])
    return regions.filter(F.col("active")).select(F.explode(months).alias("deal_ymd"), "lawd_cd")


# Jobs over a folder of source tables.

def field_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per cleaned field per month batch of the current landed zone."""
    t = Tables(spark, tables_dir)
    return field_null_profile_of(t.landings, t.trade_items)


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw repeats and rows removed by deduplication per month batch."""
    t = Tables(spark, tables_dir)
    return duplicate_summary_of(t.landings, t.trade_items)


def cancellation_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cancelled records per month batch of the current landed zone."""
    t = Tables(spark, tables_dir)
    return cancellation_rate_by_month_of(t.landings, t.trade_items)


def cancelled_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled trades of the current landed zone with their cancel date."""
    t = Tables(spark, tables_dir)
    return cancelled_trades_of(t.landings, t.trade_items)


def month_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how late each month's units were landed and reloaded."""
    return month_freshness_of(Tables(spark, tables_dir).landings)


def unit_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, empty or loaded, for every month from 2021 on and every active district."""
    t = Tables(spark, tables_dir)
    return unit_coverage_of(t.landings, t.trade_items, t.regions)


def inactive_region_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts present in the landed zone but not in the active load list."""
    t = Tables(spark, tables_dir)
    return inactive_region_landings_of(t.landings, t.regions)


def latest_landing_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current landing of each unit of the landed zone."""
    t = Tables(spark, tables_dir)
    return latest_landing_per_unit_of(t.landings, t.trade_items)


def validate_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings whose record count differs from their totalCount."""
    t = Tables(spark, tables_dir)
    return validate_landing_counts_of(t.landings, t.trade_items)


def landing_revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records added, withdrawn and kept by each reload against the landing before it."""
    t = Tables(spark, tables_dir)
    return landing_revision_diff_of(t.landings, t.trade_items)


def quarantine_strict_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag records a strict run would reject, write them whole to a quarantine dataset, and return the flags."""
    t = Tables(spark, tables_dir)
    out = new_location(spark, "quarantine")
    quarantine_strict_failures_of(t.landings, t.trade_items).write.parquet(out)
    # declared columns only: the raw fields stay in the dataset
    return spark.read.schema(
        "landing_id bigint, page_no int, bad_amount boolean, bad_area boolean, bad_floor boolean, "
        "bad_date boolean").parquet(out)


def normalize_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and record count of every raw document."""
    return normalize_items_of(Tables(spark, tables_dir).raw_docs)


def detect_corrupt_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw documents that do not parse and whether they were replaced."""
    return detect_corrupt_documents_of(Tables(spark, tables_dir).raw_docs)


def raw_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record field names present in the raw documents."""
    return raw_field_inventory_of(Tables(spark, tables_dir).raw_docs)


def scan_raw_month(spark: SparkSession, tables_dir: str, month: str = "202003") -> DataFrame:
    """The records of one month of raw documents, one string row each."""
    return scan_raw_month_of(Tables(spark, tables_dir).raw_docs, month)


def previous_month_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month a daily refresh run at each landing time would reload."""
    return previous_month_key_of(Tables(spark, tables_dir).landings)


def request_grid(spark: SparkSession, tables_dir: str, first: str = "202601", last: str = "202612") -> DataFrame:
    """Load units of a month range for every active district."""
    return request_grid_of(Tables(spark, tables_dir).regions, first, last)


# DuckDB SQL stating what the reports above return, over the source tables; the tests compare with it.

FIELD_NULL_PROFILE_SQL = f"""WITH {CURRENT_ITEMS_CTE},
c AS ({sql_cleaned_select('cur_items', 'deal_ymd,')})
SELECT deal_ymd, count(*) AS rows,
       count(*) FILTER (WHERE apt_name IS NULL) AS null_apt_name,
       count(*) FILTER (WHERE deal_amount IS NULL) AS null_deal_amount,
       count(*) FILTER (WHERE exclusive_area IS NULL) AS null_exclusive_area,
       count(*) FILTER (WHERE floor_no IS NULL) AS null_floor_no,
       count(*) FILTER (WHERE sgg_code IS NULL) AS null_sgg_code,
       count(*) FILTER (WHERE umd_name IS NULL) AS null_umd_name,
       count(*) FILTER (WHERE deal_date IS NULL) AS null_deal_date
FROM c GROUP BY deal_ymd"""

DUPLICATE_SUMMARY_SQL = f"""WITH {CURRENT_ITEMS_CTE},
c AS ({sql_cleaned_select('cur_items', 'deal_ymd,')}),
r AS (SELECT deal_ymd, count(*) AS raw_rows FROM cur_items GROUP BY deal_ymd),
d AS (SELECT deal_ymd, count(*) AS distinct_raw FROM
        (SELECT DISTINCT deal_ymd, {', '.join(RECORD_FIELD_LIST)} FROM cur_items) GROUP BY deal_ymd),
a AS (SELECT deal_ymd, count(*) AS after_clean FROM (SELECT DISTINCT deal_ymd, {CLEANED12} FROM c)
      GROUP BY deal_ymd)
SELECT deal_ymd, raw_rows, raw_rows - distinct_raw AS exact_repeats, after_clean,
       raw_rows - after_clean AS removed
FROM r JOIN d USING (deal_ymd) JOIN a USING (deal_ymd)"""

CANCELLATION_RATE_BY_MONTH_SQL = f"""WITH {CURRENT_ITEMS_CTE}
SELECT deal_ymd, count(*) AS rows, count(*) FILTER (WHERE trim(cdealType, ' ') = 'O') AS cancelled,
       count(*) FILTER (WHERE trim(cdealType, ' ') = 'O') / count(*) AS rate
FROM cur_items GROUP BY deal_ymd"""

CANCELLED_TRADES_SQL = f"""WITH {CURRENT_ITEMS_CTE},
c AS ({sql_cleaned_select("(SELECT * FROM cur_items WHERE trim(cdealType, ' ') = 'O')", 'deal_ymd, cdealDay,')})
SELECT DISTINCT deal_ymd, {CURATED9},
       CASE WHEN regexp_full_match(cdealDay, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}') THEN
            {sql_date("2000 + CAST(substr(cdealDay, 1, 2) AS INTEGER)", "CAST(substr(cdealDay, 4, 2) AS INTEGER)",
                      "CAST(substr(cdealDay, 7, 2) AS INTEGER)")} END AS cancel_date
FROM c"""

MONTH_FRESHNESS_SQL = """
SELECT deal_ymd, count(DISTINCT lawd_cd) AS units, count(*) AS landings,
       count(*) - count(DISTINCT lawd_cd) AS reloads,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       CAST(floor((epoch_us(max(landed_at)) - epoch_us(CAST(strptime(deal_ymd, '%Y%m') + INTERVAL 1 MONTH AS DATE)))
                  / 86400000000.0) AS INTEGER) AS max_lag_days
FROM landings GROUP BY deal_ymd"""

UNIT_COVERAGE_SQL = f"""WITH
months AS (SELECT strftime(d, '%Y%m') AS deal_ymd FROM
           range(DATE '2021-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)),
grid AS (SELECT m.deal_ymd, r.lawd_cd FROM months m, regions r WHERE r.active),
{CURRENT_ITEMS_CTE.strip()},
versions AS (SELECT deal_ymd, lawd_cd, count(*) AS n FROM landings GROUP BY ALL),
items AS (SELECT landing_id, count(*) AS n FROM trade_items GROUP BY ALL)
SELECT g.deal_ymd, g.lawd_cd, coalesce(v.n, 0) AS landings,
       CASE WHEN c.landing_id IS NULL THEN 'missing' WHEN coalesce(i.n, 0) = 0 THEN 'empty'
            ELSE 'loaded' END AS status,
       coalesce(i.n, 0) AS items
FROM grid g LEFT JOIN versions v USING (deal_ymd, lawd_cd)
            LEFT JOIN cur_landing c USING (deal_ymd, lawd_cd)
            LEFT JOIN items i ON i.landing_id = c.landing_id"""

INACTIVE_REGION_LANDINGS_SQL = """
SELECT l.lawd_cd, bool_or(r.lawd_cd IS NOT NULL) AS in_regions, count(*) AS landings,
       max(l.deal_ymd) AS last_ymd, max(l.landed_at) AS last_landed_at
FROM landings l LEFT JOIN regions r ON r.lawd_cd = l.lawd_cd
WHERE NOT coalesce(r.active, FALSE)
GROUP BY l.lawd_cd"""

LATEST_LANDING_PER_UNIT_SQL = f"""WITH
ranked AS (SELECT *, row_number() OVER (PARTITION BY deal_ymd, lawd_cd ORDER BY landed_at DESC,
                  landing_id DESC) AS rn, count(*) OVER (PARTITION BY deal_ymd, lawd_cd) AS versions FROM landings),
items AS (SELECT landing_id, count(*) AS n FROM trade_items GROUP BY ALL)
SELECT deal_ymd, lawd_cd, r.landing_id, landed_at, versions, coalesce(i.n, 0) AS items,
       {sql_int('total_count')} AS total_count
FROM ranked r LEFT JOIN items i USING (landing_id) WHERE rn = 1"""

VALIDATE_LANDING_COUNTS_SQL = f"""WITH
ranked AS (SELECT *, row_number() OVER (PARTITION BY deal_ymd, lawd_cd ORDER BY landed_at DESC,
                  landing_id DESC) = 1 AS current FROM landings),
s AS (SELECT landing_id, count(*) AS items, count(DISTINCT page_no) AS pages, max(page_no) AS max_page
      FROM trade_items GROUP BY ALL),
j AS (SELECT r.landing_id, deal_ymd, lawd_cd, {sql_int('total_count')} AS total_count,
             coalesce(s.items, 0) AS items, coalesce(s.pages, 0) AS pages, s.max_page, current
      FROM ranked r LEFT JOIN s USING (landing_id))
SELECT * FROM j WHERE total_count IS NULL OR items <> total_count"""

LANDING_REVISION_DIFF_SQL = f"""WITH
seq AS (SELECT landing_id, deal_ymd, lawd_cd,
               lag(landing_id) OVER (PARTITION BY deal_ymd, lawd_cd ORDER BY landed_at, landing_id) AS prev
        FROM landings),
c AS (SELECT DISTINCT landing_id, {CLEANED12} FROM ({sql_cleaned_select('trade_items', 'landing_id,')})),
pairs AS (SELECT * FROM seq WHERE prev IS NOT NULL),
cur AS (SELECT p.landing_id AS pair, c.* EXCLUDE (landing_id) FROM pairs p JOIN c ON c.landing_id = p.landing_id),
old AS (SELECT p.landing_id AS pair, c.* EXCLUDE (landing_id) FROM pairs p JOIN c ON c.landing_id = p.prev),
added AS (SELECT pair, count(*) AS n FROM (SELECT * FROM cur EXCEPT SELECT * FROM old) GROUP BY pair),
removed AS (SELECT pair, count(*) AS n FROM (SELECT * FROM old EXCEPT SELECT * FROM cur) GROUP BY pair),
kept AS (SELECT pair, count(*) AS n FROM (SELECT * FROM cur INTERSECT SELECT * FROM old) GROUP BY pair)
SELECT p.landing_id, p.prev AS prev_landing_id, p.deal_ymd, p.lawd_cd,
       coalesce(a.n, 0) AS added, coalesce(r.n, 0) AS removed, coalesce(k.n, 0) AS kept
FROM pairs p LEFT JOIN added a ON a.pair = p.landing_id LEFT JOIN removed r ON r.pair = p.landing_id
             LEFT JOIN kept k ON k.pair = p.landing_id"""

QUARANTINE_STRICT_FAILURES_SQL = f"""WITH {CURRENT_ITEMS_CTE},
f AS (SELECT landing_id, page_no,
        {sql_blank_to_null('dealAmount')} IS NOT NULL AND ({sql_amount('dealAmount')}) IS NULL AS bad_amount,
        {sql_blank_to_null('excluUseAr')} IS NOT NULL AND ({sql_decimal('excluUseAr')}) IS NULL AS bad_area,
        {sql_blank_to_null('floor')} IS NOT NULL AND ({sql_int('floor')}) IS NULL AS bad_floor,
        {sql_blank_to_null('dealYear')} IS NOT NULL AND {sql_blank_to_null('dealMonth')} IS NOT NULL
          AND {sql_blank_to_null('dealDay')} IS NOT NULL
          AND {sql_date(sql_int('dealYear'), sql_int('dealMonth'), sql_int('dealDay'))} IS NULL AS bad_date
      FROM cur_items)
SELECT * FROM f WHERE bad_amount OR bad_area OR bad_floor OR bad_date"""

NORMALIZE_ITEMS_SQL = """
SELECT doc_id,
       CASE WHEN NOT json_valid(doc) THEN 'corrupt'
            WHEN json_type(doc, '$.response.body.items') IS NULL
              OR json_type(doc, '$.response.body.items') = 'NULL' THEN 'none'
            WHEN json_type(doc, '$.response.body.items.item') = 'OBJECT' THEN 'one'
            WHEN json_type(doc, '$.response.body.items.item') = 'ARRAY' THEN 'many'
            ELSE 'none' END AS shape,
       CASE WHEN NOT json_valid(doc) THEN NULL
            WHEN json_type(doc, '$.response.body.items.item') = 'OBJECT' THEN 1
            WHEN json_type(doc, '$.response.body.items.item') = 'ARRAY'
              THEN CAST(json_array_length(doc, '$.response.body.items.item') AS INTEGER)
            ELSE 0 END AS item_count,
       CASE WHEN json_valid(doc) THEN TRY_CAST(json_extract_string(doc, '$.response.body.totalCount') AS INTEGER)
            END AS total_count,
       row_number() OVER (PARTITION BY deal_ymd, lawd_cd ORDER BY landed_at DESC, doc_id DESC) = 1 AS current
FROM raw_docs"""

DETECT_CORRUPT_DOCUMENTS_SQL = """
SELECT doc_id, deal_ymd, lawd_cd, path, landed_at, NOT current AS superseded FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_ymd, lawd_cd ORDER BY landed_at DESC, doc_id DESC) = 1
              AS current FROM raw_docs)
WHERE NOT json_valid(doc)"""

RAW_FIELD_INVENTORY_SQL = """WITH
lists AS (SELECT doc_id,
                 CASE json_type(doc, '$.response.body.items.item')
                      WHEN 'ARRAY' THEN json_extract(doc, '$.response.body.items.item[*]')
                      WHEN 'OBJECT' THEN [json_extract(doc, '$.response.body.items.item')]
                      ELSE [] END AS lst
          FROM raw_docs WHERE json_valid(doc)),
recs AS (SELECT doc_id, unnest(lst) AS r FROM lists),
keys AS (SELECT doc_id, unnest(json_keys(r)) AS field FROM recs)
SELECT field, count(DISTINCT doc_id) AS documents, count(*) AS records FROM keys GROUP BY field"""

SCAN_RAW_MONTH_SQL = f"""WITH {raw_doc_records_cte("deal_ymd = '202003'")}
SELECT * FROM doc_records"""

PREVIOUS_MONTH_KEY_SQL = """
SELECT landing_id, strftime(CAST(timezone('UTC', landed_at) AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS prev_ymd
FROM landings"""

REQUEST_GRID_SQL = """
SELECT strftime(d, '%Y%m') AS deal_ymd, r.lawd_cd
FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d), regions r WHERE r.active"""
