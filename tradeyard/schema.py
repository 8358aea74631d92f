"""Field lists and schemas of the apartment-sale feed.

The raw record fields are the element names of one trade record in the public API response, in the
order the API returns them.  Every raw value is a string.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen record fields of one apartment trade, as named by the API.
RECORD_FIELDS: tuple[str, ...] = (
    "dealYear", "dealMonth", "dealDay", "aptNm", "dealAmount", "excluUseAr", "floor", "sggCd",
    "umdNm", "buildYear", "jibun", "aptDong", "dealingGbn", "cdealType", "cdealDay", "rgstDate",
)

# Raw field -> curated column for the nine fields that curation keeps.
CURATED_SOURCES: tuple[tuple[str, str], ...] = (
    ("dealYear", "deal_year"),
    ("dealMonth", "deal_month"),
    ("dealDay", "deal_day"),
    ("aptNm", "apt_name"),
    ("dealAmount", "deal_amount"),
    ("excluUseAr", "exclusive_area"),
    ("floor", "floor_no"),
    ("sggCd", "sgg_code"),
    ("umdNm", "umd_name"),
)

# Text columns that are trimmed and whose blanks become null.
TEXT_COLUMNS: tuple[str, ...] = ("apt_name", "deal_amount", "sgg_code", "umd_name")

# The twelve cleaned columns; two rows equal on all of them are duplicates.
CLEANED_COLUMNS: tuple[str, ...] = (
    "deal_year", "deal_month", "deal_day", "apt_name", "deal_amount", "exclusive_area", "floor_no",
    "sgg_code", "umd_name", "deal_date", "year", "month",
)

# Columns of the published curated table, in order; year and month are its partitions.
CURATED_COLUMNS: tuple[str, ...] = (
    "apt_name", "deal_amount", "exclusive_area", "floor_no", "sgg_code", "umd_name", "deal_date",
    "year", "month",
)

CURATED_SCHEMA = T.StructType([
    T.StructField("apt_name", T.StringType()),
    T.StructField("deal_amount", T.IntegerType()),
    T.StructField("exclusive_area", T.DoubleType()),
    T.StructField("floor_no", T.IntegerType()),
    T.StructField("sgg_code", T.StringType()),
    T.StructField("umd_name", T.StringType()),
    T.StructField("deal_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

# A record as a string map keeps fields the curation does not know about.
RECORD_MAP = T.MapType(T.StringType(), T.StringType())

# Envelope of a raw JSON document whose records are a list, or absent: nearly all documents.
RAW_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("body", T.StructType([
            T.StructField("items", T.StructType([T.StructField("item", T.ArrayType(RECORD_MAP))])),
            T.StructField("numOfRows", T.StringType()),
            T.StructField("totalCount", T.StringType()),
        ])),
    ])),
])

# Envelope of one XML API response page.
XML_PAGE_SCHEMA = T.StructType([
    T.StructField("header", T.StructType([
        T.StructField("resultCode", T.StringType()),
        T.StructField("resultMsg", T.StringType()),
    ])),
    T.StructField("body", T.StructType([
        T.StructField("items", T.StructType([T.StructField("item", T.ArrayType(RECORD_MAP))])),
        T.StructField("numOfRows", T.StringType()),
        T.StructField("pageNo", T.StringType()),
        T.StructField("totalCount", T.StringType()),
    ])),
])
