"""Every job that has DuckDB SQL stating its result returns the same rows on the same tables."""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_same_rows
from tradeyard.plans import curate, indicators, market, quality, records, resales, storage, valuation

CASES = [
    ("typed_projection", records.typed_projection, records.TYPED_PROJECTION_SQL),
    ("trim_strings", records.trim_strings, records.TRIM_STRINGS_SQL),
    ("blank_to_null", records.blank_to_null, records.BLANK_TO_NULL_SQL),
    ("parse_amount", records.parse_amount, records.PARSE_AMOUNT_SQL),
    ("derive_date_parts", records.derive_date_parts, records.DERIVE_DATE_PARTS_SQL),
    ("clean_trade_records", records.clean_trade_records, records.CLEAN_TRADE_RECORDS_SQL),
    ("dedup_rows", records.dedup_rows, records.DEDUP_ROWS_SQL),
    ("previous_month_key", quality.previous_month_key, quality.PREVIOUS_MONTH_KEY_SQL),
    ("quarantine_strict_failures", quality.quarantine_strict_failures, quality.QUARANTINE_STRICT_FAILURES_SQL),
    ("curate_landed_month", curate.curate_landed_month, curate.CURATE_LANDED_MONTH_SQL),
    ("curate_month", curate.curate_month, curate.CURATE_MONTH_SQL),
    ("rebuild_curated_history", curate.rebuild_curated_history, curate.REBUILD_CURATED_HISTORY_SQL),
    ("month_guard_set_aside", curate.month_guard_set_aside, curate.MONTH_GUARD_SET_ASIDE_SQL),
    ("district_month_sales", indicators.district_month_sales, indicators.DISTRICT_MONTH_SALES_SQL),
    ("median_price_per_area", indicators.median_price_per_area, indicators.MEDIAN_PRICE_PER_AREA_SQL),
    ("top_complexes_by_volume", indicators.top_complexes_by_volume, indicators.TOP_COMPLEXES_BY_VOLUME_SQL),
    ("sido_month_rollup", indicators.sido_month_rollup, indicators.SIDO_MONTH_ROLLUP_SQL),
    ("year_over_year_district_price", indicators.year_over_year_district_price,
     indicators.YEAR_OVER_YEAR_DISTRICT_PRICE_SQL),
    ("rolling_three_month_volume", indicators.rolling_three_month_volume,
     indicators.ROLLING_THREE_MONTH_VOLUME_SQL),
    ("district_rank_by_month", indicators.district_rank_by_month, indicators.DISTRICT_RANK_BY_MONTH_SQL),
    ("complex_price_history", indicators.complex_price_history, indicators.COMPLEX_PRICE_HISTORY_SQL),
    ("field_null_profile", quality.field_null_profile, quality.FIELD_NULL_PROFILE_SQL),
    ("duplicate_summary", quality.duplicate_summary, quality.DUPLICATE_SUMMARY_SQL),
    ("raw_field_inventory", quality.raw_field_inventory, quality.RAW_FIELD_INVENTORY_SQL),
    ("unit_coverage", quality.unit_coverage, quality.UNIT_COVERAGE_SQL),
    ("cancellation_rate_by_month", quality.cancellation_rate_by_month, quality.CANCELLATION_RATE_BY_MONTH_SQL),
    ("cancelled_trades", quality.cancelled_trades, quality.CANCELLED_TRADES_SQL),
    ("month_freshness", quality.month_freshness, quality.MONTH_FRESHNESS_SQL),
    ("latest_landing_per_unit", quality.latest_landing_per_unit, quality.LATEST_LANDING_PER_UNIT_SQL),
    ("validate_landing_counts", quality.validate_landing_counts, quality.VALIDATE_LANDING_COUNTS_SQL),
    ("detect_corrupt_documents", quality.detect_corrupt_documents, quality.DETECT_CORRUPT_DOCUMENTS_SQL),
    ("landing_revision_diff", quality.landing_revision_diff, quality.LANDING_REVISION_DIFF_SQL),
    ("inactive_region_landings", quality.inactive_region_landings, quality.INACTIVE_REGION_LANDINGS_SQL),
    ("normalize_items", quality.normalize_items, quality.NORMALIZE_ITEMS_SQL),
    ("scan_raw_month", quality.scan_raw_month, quality.SCAN_RAW_MONTH_SQL),
    ("request_grid", quality.request_grid, quality.REQUEST_GRID_SQL),
    ("publish_month_partitions", storage.publish_month_partitions, storage.PUBLISH_MONTH_PARTITIONS_SQL),
    ("write_partitioned_parquet", storage.write_partitioned_parquet, records.CLEAN_TRADE_RECORDS_SQL),
    ("register_curated_table", storage.register_curated_table, storage.REGISTER_CURATED_TABLE_SQL),
    ("clear_month", storage.clear_month, storage.CLEAR_MONTH_SQL),
    ("land_raw_documents", storage.land_raw_documents, storage.LAND_RAW_DOCUMENTS_SQL),
    ("deal_type_share_by_month", market.deal_type_share_by_month, market.DEAL_TYPE_SHARE_BY_MONTH_SQL),
    ("registration_lag_by_month", market.registration_lag_by_month, market.REGISTRATION_LAG_BY_MONTH_SQL),
    ("cancellation_lag_by_month", market.cancellation_lag_by_month, market.CANCELLATION_LAG_BY_MONTH_SQL),
    ("building_age_at_sale", market.building_age_at_sale, market.BUILDING_AGE_AT_SALE_SQL),
    ("sales_after_cancellation", resales.sales_after_cancellation, resales.SALES_AFTER_CANCELLATION_SQL),
    ("price_against_recent_sales", valuation.price_against_recent_sales, valuation.PRICE_AGAINST_RECENT_SALES_SQL),
    ("repeat_sales_index", resales.repeat_sales_index, resales.REPEAT_SALES_SQL),
    ("record_high_sales", valuation.record_high_sales, valuation.RECORD_HIGH_SALES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf01_dir, name, job, sql):
    assert_same_rows(job(spark, sf01_dir), sql, sf01_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd_tables(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
