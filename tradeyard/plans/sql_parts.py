"""DuckDB SQL that states what the curation computes, used to test the Spark jobs.

The SQL runs over views named after the source tables (``landings``, ``trade_items``, ``raw_docs``,
``regions``).  It is written independently of the Spark code and avoids DuckDB behaviour that differs
from Spark's: ``trim`` names the space character explicitly (DuckDB would also strip U+00A0 and
U+3000), numbers are accepted only when they match a pattern (DuckDB's ``TRY_CAST('3.7' AS INT)`` is 4),
``replace`` is used instead of ``regexp_replace`` (which replaces only the first match), and dates
go through ``try(make_date(...))``.
"""

from __future__ import annotations


def sql_int(x: str) -> str:
    """A 32-bit integer with optional surrounding white space, else NULL."""
    return (f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) END")


def sql_decimal(x: str) -> str:
    """A decimal number (optional sign, digits, optional point and digits), else NULL."""
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({x} AS DOUBLE) END"


def sql_blank_to_null(x: str) -> str:
    return f"nullif(trim({x}, ' '), '')"


def sql_amount(x: str) -> str:
    digits = f"replace({sql_blank_to_null(x)}, ',', '')"
    return f"CASE WHEN regexp_full_match({digits}, '[+-]?[0-9]+') THEN TRY_CAST({digits} AS INTEGER) END"


def sql_date(y: str, m: str, d: str) -> str:
    return f"try(make_date({y}, {m}, {d}))"


def sql_cleaned_select(src: str, keep: str) -> str:
    """SELECT of the twelve cleaned columns over raw records ``src`` (with raw field names)."""
    y, m, d = sql_int("dealYear"), sql_int("dealMonth"), sql_int("dealDay")
    date = sql_date(y, m, d)
    return f"""SELECT {keep}
           {y} AS deal_year, {m} AS deal_month, {d} AS deal_day,
           {sql_blank_to_null('aptNm')} AS apt_name,
           {sql_amount('dealAmount')} AS deal_amount,
           {sql_decimal('excluUseAr')} AS exclusive_area,
           {sql_int('floor')} AS floor_no,
           {sql_blank_to_null('sggCd')} AS sgg_code,
           {sql_blank_to_null('umdNm')} AS umd_name,
           {date} AS deal_date,
           CAST(year({date}) AS INTEGER) AS year,
           CAST(month({date}) AS INTEGER) AS month
    FROM {src}"""


RECORD_FIELD_LIST = ("dealYear", "dealMonth", "dealDay", "aptNm", "dealAmount", "excluUseAr", "floor",
                     "sggCd", "umdNm", "buildYear", "jibun", "aptDong", "dealingGbn", "cdealType",
                     "cdealDay", "rgstDate")

CLEANED12 = ("deal_year, deal_month, deal_day, apt_name, deal_amount, exclusive_area, floor_no, "
             "sgg_code, umd_name, deal_date, year, month")
CURATED9 = "apt_name, deal_amount, exclusive_area, floor_no, sgg_code, umd_name, deal_date, year, month"

# Current landing of each unit and its trade items, tagged with the unit.
CURRENT_ITEMS_CTE = """
cur_landing AS (
    SELECT landing_id, deal_ymd, lawd_cd FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_ymd, lawd_cd
                                     ORDER BY landed_at DESC, landing_id DESC) AS rn
        FROM landings) WHERE rn = 1),
cur_items AS (
    SELECT c.deal_ymd, c.lawd_cd, t.* FROM trade_items t JOIN cur_landing c USING (landing_id))"""


def raw_doc_records_cte(month_filter: str = "TRUE") -> str:
    """CTEs ``doc_records``: records of current, valid raw documents (by unit), with ``item_no``."""
    fields = ",\n               ".join(f"json_extract_string(r, '$.{f}') AS {f}" for f in RECORD_FIELD_LIST)
    return f"""
cur_doc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_ymd, lawd_cd
                                     ORDER BY landed_at DESC, doc_id DESC) AS rn
        FROM raw_docs WHERE {month_filter}) WHERE rn = 1),
doc_lists AS (
    SELECT deal_ymd, lawd_cd, path,
           CASE json_type(doc, '$.response.body.items.item')
                WHEN 'ARRAY' THEN json_extract(doc, '$.response.body.items.item[*]')
                WHEN 'OBJECT' THEN [json_extract(doc, '$.response.body.items.item')]
                ELSE [] END AS lst
    FROM cur_doc WHERE json_valid(doc)),
doc_items AS (
    SELECT deal_ymd, lawd_cd, unnest(lst) AS r, unnest(range(1, len(lst) + 1)) AS item_no FROM doc_lists),
doc_records AS (
    SELECT deal_ymd, lawd_cd, CAST(item_no AS INTEGER) AS item_no,
               {fields}
    FROM doc_items)"""


def curated_history_cte() -> str:
    """CTE ``curated``: the curated table rebuilt from both raw forms, month guard applied."""
    return f"""{CURRENT_ITEMS_CTE},
{raw_doc_records_cte()},
landed_clean AS ({sql_cleaned_select('cur_items', 'deal_ymd,')}),
doc_clean AS ({sql_cleaned_select('doc_records', 'deal_ymd,')}),
batches AS (
    SELECT DISTINCT deal_ymd, {CLEANED12} FROM landed_clean
    UNION
    SELECT DISTINCT deal_ymd, {CLEANED12} FROM doc_clean),
curated AS (
    SELECT {CURATED9} FROM batches
    WHERE deal_date IS NOT NULL AND strftime(deal_date, '%Y%m') = deal_ymd)"""
