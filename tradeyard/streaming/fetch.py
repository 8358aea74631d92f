"""Land fetched units as their API responses stream in.

Each micro-batch holds HTTP attempts of fetch runs.  In ``foreachBatch``:

1. The attempts are decoded once and appended to an attempt log partitioned by
   ``(run_id, batch_id)`` (a retried batch replaces its own partitions, so it is logged once).
2. For the (run, unit) pairs the batch touches, completeness is recomputed from the log: page 1's
   ``totalCount`` and page size give the pages, each needs a valid response (the latest counts), and
   the records must add up.  A unit that just became complete is a landing candidate, stamped with
   the time of its latest chosen response.
3. Candidates go to a landing register partitioned by ``batch_id``.  Per unit, the candidate with the
   latest completing response is in force; when that is a candidate of this batch, the unit's raw
   document is written, replacing the older one.

The final register gives, per unit landed at least once, the run in force, its totalCount and records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeyard.operators.paging import UNIT, assemble_pages, decode_pages, unit_completeness
from tradeyard.plans.refresh import chosen_records
from tradeyard.sources import raw_zone

ATTEMPT_SCHEMA = (
    "attempt_id bigint, run_id string, deal_ymd string, lawd_cd string, page_no int, rows_requested int, "
    "attempt int, requested_at timestamp, http_status int, body string"
)
REGISTER_SCHEMA = (
    "deal_ymd string, lawd_cd string, run_id string, completed_at timestamp, total_count int, "
    "page_size int, records int, batch_id bigint"
)


@dataclass
class FetchStreamPaths:
    """Locations the stream maintains."""

    attempts: str
    register: str
    raw_root: str
    checkpoint: str


def in_force(register: DataFrame) -> DataFrame:
    """Per unit, the landing candidate with the latest completing response (ties: greatest run)."""
    w = Window.partitionBy(*UNIT)
    key = F.struct("completed_at", "run_id", "batch_id")
    return register.withColumn("_best", F.max(key).over(w)).filter(key == F.col("_best")).drop("_best")


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: FetchStreamPaths) -> None:
    """Apply one micro-batch of fetch attempts."""
    decoded = decode_pages(batch).drop("body").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    (decoded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id", "batch_id").parquet(paths.attempts))
    log = spark.read.parquet(paths.attempts)
    touched = log.filter(F.col("batch_id") == batch_id).select("run_id", *UNIT).distinct()
    attempts = log.join(touched, ["run_id", *UNIT], "left_semi")
    by = ("run_id",)
    status = unit_completeness(assemble_pages(attempts, by), by).filter(F.col("complete"))
    candidates = status.select(
        *UNIT, "run_id", "completed_at", "total_count", "page_size", "records",
        F.lit(batch_id).cast("bigint").alias("batch_id"))
    (candidates.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(paths.register))
    register = spark.read.schema(REGISTER_SCHEMA).parquet(paths.register)
    winners = in_force(register.join(touched.select(*UNIT).distinct(), list(UNIT), "left_semi")).filter(
        F.col("batch_id") == batch_id)
    if winners.limit(1).count() == 0:
        return
    win_attempts = attempts.join(winners.select("run_id", *UNIT), ["run_id", *UNIT], "left_semi")
    report = winners.select(*UNIT, "total_count", "page_size",
                            F.greatest(F.lit(1), F.ceil(F.col("total_count") / F.col("page_size")))
                            .cast("int").alias("expected_pages"))
    docs = raw_zone.unit_documents(report.select(*UNIT, "total_count", "page_size"),
                                   chosen_records(win_attempts, report))
    raw_zone.write_documents(docs, paths.raw_root)


def start(spark: SparkSession, source_dir: str, paths: FetchStreamPaths, files_per_trigger: int = 1,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream over arriving attempt files in ``source_dir``."""
    stream = spark.readStream.schema(ATTEMPT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(
        source_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, paths)).option(
        "checkpointLocation", f"{paths.checkpoint}/query")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_units(spark: SparkSession, paths: FetchStreamPaths) -> DataFrame:
    """One row per unit landed at least once: the run in force, its totalCount and records."""
    register = spark.read.schema(REGISTER_SCHEMA).parquet(paths.register)
    return in_force(register).select(*UNIT, "run_id", "total_count", "records")
