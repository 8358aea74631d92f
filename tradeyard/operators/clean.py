"""Cleaning of raw trade records, as ``DataFrame -> DataFrame`` steps.

The steps run in the order the curated table needs: keep and type the nine fields, trim the text
fields, turn blanks into nulls, parse the amount, then build the contract date.  Every step is a
projection, so Catalyst collapses the chain into one codegen stage next to the scan; only
``dedup_rows`` shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeyard.functions import cleaning as fn
from tradeyard.schema import CLEANED_COLUMNS, CURATED_COLUMNS, TEXT_COLUMNS

# Columns that identify where a raw record came from and are copied through cleaning.
LINEAGE_COLUMNS: tuple[str, ...] = ("landing_id", "page_no")


def _present(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [n for n in names if n in df.columns]


def typed_columns() -> list[Column]:
    """The nine curated fields renamed, with the numeric ones cast and the text ones untouched."""
    return [
        fn.parse_int("dealYear").alias("deal_year"),
        fn.parse_int("dealMonth").alias("deal_month"),
        fn.parse_int("dealDay").alias("deal_day"),
        F.col("aptNm").alias("apt_name"),
        F.col("dealAmount").alias("deal_amount"),
        fn.parse_decimal("excluUseAr").alias("exclusive_area"),
        fn.parse_int("floor").alias("floor_no"),
        F.col("sggCd").alias("sgg_code"),
        F.col("umdNm").alias("umd_name"),
    ]


def typed_projection(records: DataFrame, keep: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Keep and rename the nine curated raw fields and cast the numeric ones, before any cleaning."""
    return records.select(*_present(records, keep), *typed_columns())


def trim_strings(records: DataFrame, keep: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Strip outer U+0020 spaces from complex name, amount text, district code and neighbourhood."""
    return records.select(
        *_present(records, keep),
        fn.trim_spaces("aptNm").alias("apt_name"),
        fn.trim_spaces("dealAmount").alias("deal_amount"),
        fn.trim_spaces("sggCd").alias("sgg_code"),
        fn.trim_spaces("umdNm").alias("umd_name"),
    )


def blank_to_null(records: DataFrame, keep: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Trim the four text fields, then turn empty strings into nulls."""
    return records.select(
        *_present(records, keep),
        fn.blank_to_null("aptNm").alias("apt_name"),
        fn.blank_to_null("dealAmount").alias("deal_amount"),
        fn.blank_to_null("sggCd").alias("sgg_code"),
        fn.blank_to_null("umdNm").alias("umd_name"),
    )


def parse_amount(records: DataFrame, keep: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Parse the price text with thousands commas into an int in units of 10,000 won."""
    return records.select(*_present(records, keep), fn.parse_amount("dealAmount").alias("deal_amount"))


def derive_date_parts(records: DataFrame, keep: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Build the contract date from the year, month and day text, then its year and month."""
    d = fn.contract_date(fn.parse_int("dealYear"), fn.parse_int("dealMonth"), fn.parse_int("dealDay"))
    return records.select(
        *_present(records, keep),
        d.alias("deal_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
    )


def clean_trade_records(records: DataFrame, keep: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Apply all field cleaning: trim, blanks to null, amount parsing, casts and the contract date.

    The result has ``keep`` columns followed by the twelve cleaned columns.  No row is dropped.

    The date stands behind an explode of one element.  A later filter on it would otherwise be evaluated on the raw
    fields, and parse them again for each time that the date names its parts.
    """
    typed = records.select(
        *_present(records, keep),
        *[c for c in typed_columns()],
    )
    cleaned = typed.withColumns({c: fn.blank_to_null(c) for c in TEXT_COLUMNS})
    cleaned = cleaned.withColumn("deal_amount", fn.parse_amount("deal_amount"))
    d = fn.contract_date("deal_year", "deal_month", "deal_day")
    return cleaned.select("*", F.explode(F.array(d)).alias("deal_date")).withColumns(
        {"year": F.year("deal_date"), "month": F.month("deal_date")}
    )


def dedup_rows(cleaned: DataFrame, batch: Sequence[str] = ("deal_ymd",), count_as: str | None = None) -> DataFrame:
    """Keep one row per distinct value of the batch columns and the twelve cleaned columns.

    Nulls compare equal.  The aggregate runs partial (map-side) before the shuffle, so a group of
    many identical rows -- one hot complex or a repeated page -- is collapsed before it moves and
    never lands whole on one task.  With ``count_as`` the number of input rows per output row is kept.
    """
    keys = [*batch, *CLEANED_COLUMNS]
    if count_as:
        return cleaned.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))
    return cleaned.select(*keys).dropDuplicates()


def to_curated(df: DataFrame) -> DataFrame:
    """Project deduplicated rows onto the published curated columns (date parts dropped)."""
    return df.select(*CURATED_COLUMNS)
