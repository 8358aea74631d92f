"""Plan checks: filters reach the scans and partition filters prune the curated table."""

from __future__ import annotations

from tradeyard.operators.current import current_items
from tradeyard.plans.curate import current_documents, read_published
from tradeyard.plans.fetch import run_attempts
from tradeyard.plans.indicators import curated_table
from tradeyard.plans.curate import curated_table_path
from tradeyard.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_read_prunes_partitions(spark, sf01_dir):
    plan = plan_of(read_published(spark, curated_table_path(spark, sf01_dir), ["202505"]))
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [", 1)[1].split("]")[0]


def test_run_filter_reaches_the_fetch_scan(spark, sf01_dir):
    plan = plan_of(run_attempts(Tables(spark, sf01_dir).fetch_pages, "r20270105-0020"))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]")[0]
    assert "EqualTo(run_id,r20270105-0020)" in pushed


def test_report_reads_only_needed_columns(spark, sf01_dir):
    df = curated_table(spark, sf01_dir).groupBy("sgg_code").count()
    schema = plan_of(df).split("ReadSchema: ", 1)[1].split("\n")[0]
    assert "sgg_code" in schema and "apt_name" not in schema and "deal_amount" not in schema


def without_small_tables(spark, make) -> str:
    """The plan of ``make()`` when Spark takes no table for small enough to broadcast by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return plan_of(make())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_documents_are_not_sorted_to_find_the_current_ones(spark, sf01_dir):
    docs = Tables(spark, sf01_dir).raw_docs
    assert "SortMergeJoin" not in without_small_tables(spark, lambda: current_documents(docs))


def test_raw_records_are_not_sorted_to_find_the_current_ones(spark, sf01_dir):
    t = Tables(spark, sf01_dir)
    assert "SortMergeJoin" not in without_small_tables(spark, lambda: current_items(t.landings, t.trade_items))
