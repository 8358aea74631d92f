"""Keep the curated table and the district sales current while landings arrive as a stream.

Each micro-batch holds whole landings: one row per trade record of a landing, or a single row with
null record fields for an empty landing.  The batch is handled in ``foreachBatch``:

1. Its rows are appended to a landing log partitioned by ``(deal_ymd, batch_id)``.  The write
   replaces exactly the partitions of this batch id, so a batch retried after a failure is written
   once, and the checkpoint lets a restarted query resume after the last committed batch.
2. For the months the batch touches, the current landing of each unit is resolved from the log
   (a later landing replaces an earlier one, late ones included), its records are cleaned and
   deduplicated within the month, and those months' curated partitions are replaced.  Rows dated in
   another month are set aside under ``deal_ymd``.
3. District sales of the touched months are recomputed from the new curated rows and their
   partitions replaced, so rows of replaced landings stop counting and emptied groups disappear.
   The partitions of a month left with no rows at all are emptied.

Work per batch is proportional to the months it touches, not to the whole history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeyard.operators.clean import clean_trade_records, dedup_rows
from tradeyard.operators.current import UNIT, current_landings
from tradeyard.plans.curate import guarded, set_aside
from tradeyard.plans.indicators import district_month_sales_of
from tradeyard.schema import RECORD_FIELDS
from tradeyard.sources import curated as sink

LANDING_COLUMNS: tuple[str, ...] = ("landing_id", "deal_ymd", "lawd_cd", "landed_at")

# Schema of the arriving rows: the landing, then one trade record (all null for an empty landing).
ARRIVAL_SCHEMA = (
    "landing_id bigint, deal_ymd string, lawd_cd string, landed_at timestamp, page_no int, "
    + ", ".join(f"{f} string" for f in RECORD_FIELDS)
)


@dataclass
class LandingStreamPaths:
    """Locations the stream maintains."""

    log: str
    curated: str
    set_aside: str
    sales: str
    checkpoint: str


def months_of(batch: DataFrame) -> list[str]:
    """The distinct months of a micro-batch (a handful; one row per month reaches the driver)."""
    return sorted(r.deal_ymd for r in batch.select("deal_ymd").distinct().collect())


def curate_months_from_log(spark: SparkSession, log_path: str, months: list[str]) -> DataFrame:
    """Deduplicated month batches of ``months`` from the landing log, current landing per unit."""
    log = spark.read.schema(ARRIVAL_SCHEMA + ", batch_id bigint").parquet(log_path).filter(
        F.col("deal_ymd").isin(months))
    landings = log.select(*LANDING_COLUMNS).distinct()
    cur = current_landings(landings).select("landing_id")
    records = log.filter(F.col("page_no").isNotNull()).join(cur, "landing_id", "left_semi")
    return dedup_rows(clean_trade_records(records, keep=("landing_id", "page_no", *UNIT)))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: LandingStreamPaths) -> None:
    """Apply one micro-batch of landings to the log, the curated table and the sales table.

    The micro-batch is read twice (its months, then the log write), so it is persisted meanwhile;
    its size is bounded by the trigger's file limit.
    """
    batch = batch.persist()
    try:
        months = months_of(batch)
        if not months:
            return
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("deal_ymd", "batch_id").parquet(paths.log))
    finally:
        batch.unpersist()
    batches = curate_months_from_log(spark, paths.log, months)
    staged = f"{paths.checkpoint}/staged/batch_id={batch_id}"
    batches.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    published = guarded(rows)
    partitions = sink.month_partitions(months)
    sink.replace_partitions(published, paths.curated, sink.PARTITIONS, partitions)
    sink.replace_partitions(set_aside(rows), paths.set_aside, ("deal_ymd",), [(m,) for m in months])
    sink.replace_partitions(district_month_sales_of(published), paths.sales, sink.PARTITIONS, partitions, source=published)


def start(spark: SparkSession, source_dir: str, paths: LandingStreamPaths,
          files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over arriving landing files in ``source_dir``."""
    stream = (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: apply_batch(spark, df, bid, paths)).option(
        "checkpointLocation", f"{paths.checkpoint}/query")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_curated(spark: SparkSession, paths: LandingStreamPaths) -> DataFrame:
    return sink.read_curated(spark, paths.curated)


def read_sales(spark: SparkSession, paths: LandingStreamPaths) -> DataFrame:
    """District sales per month."""
    return spark.read.schema(
        "sgg_code string, trades bigint, priced bigint, amount_total bigint, year int, month int"
    ).parquet(paths.sales).select(
        "sgg_code", "year", "month", "trades", "priced", "amount_total")
