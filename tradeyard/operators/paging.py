"""Decode recorded API responses and check that every page of every load unit arrived.

A fetch run requests page 1 of each unit, reads ``totalCount`` and the page size the server reports
(``numOfRows``, which may be smaller than requested), and then requests the remaining pages.  Every
HTTP attempt is one row.  A response is *valid* when its status is 200 and its body is well-formed XML
with a ``response/body`` element; for a page requested several times the latest valid response
counts.  All checks here are aggregates keyed by unit or page, so they run partial before the shuffle
and never gather a run or a unit on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeyard.functions.cleaning import parse_int
from tradeyard.schema import RECORD_FIELDS, XML_PAGE_SCHEMA

UNIT: tuple[str, str] = ("deal_ymd", "lawd_cd")
PAGE: tuple[str, str, str] = ("deal_ymd", "lawd_cd", "page_no")

# from_xml keeps raw text (no trimming) so that trimming is exactly ASCII white space, below.
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}
_ASCII_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
# What may only stand at the very start of a document: an XML declaration and a document type.
_PROLOG = r"\A(<\?xml\s[^>]*\?>)?\s*(<!DOCTYPE\s[^>\[]*>)?"

# The document inside an outer element: its roots, expected and other ones, and text outside of them.
_ROOTS_SCHEMA = T.StructType([
    T.StructField("response", T.ArrayType(XML_PAGE_SCHEMA)),
    T.StructField("xs_any", T.ArrayType(T.StringType())),
    T.StructField("_VALUE", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])


def xml_text(c: Column) -> Column:
    """Element text with surrounding ASCII white space removed; empty text becomes null."""
    return F.nullif(F.regexp_replace(c, _ASCII_EDGE_SPACE, ""), F.lit(""))


def decode_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the decoded envelope of each response body.

    Adds ``well_formed``, ``has_body``, ``result_code``, ``total_count``, ``num_of_rows``,
    ``page_reported``, ``item_count``, ``items`` (array of string maps) and ``valid`` (HTTP 200 with
    a body).  The XML is parsed once with a declared schema, inside an outer element: a parser reads only the
    first root it meets, while a well-formed document has exactly one root and no text around it.
    """
    inside = F.concat(F.lit("<whole-body>"), F.regexp_replace(body_col, _PROLOG, ""), F.lit("</whole-body>"))
    # behind an explode of one element, no later filter can repeat the parse
    out = pages.select("*", F.explode(F.array(F.from_xml(inside, _ROOTS_SCHEMA, _XML_OPTIONS))).alias("_roots"))
    roots = F.coalesce(F.array_size("_roots.response"), F.lit(0)) + F.coalesce(F.array_size("_roots.xs_any"), F.lit(0))
    well_formed = (F.col("_roots").isNotNull() & F.col("_roots._corrupt_record").isNull()
                   & F.col("_roots._VALUE").isNull() & (roots == 1))
    out = out.withColumn("well_formed", well_formed)
    out = out.withColumn("_env", F.when(F.col("well_formed"), F.get("_roots.response", F.lit(0)))).drop("_roots")
    out = out.withColumn("has_body", F.col("_env.body").isNotNull())
    b = F.col("_env.body")

    def when_body(c: Column) -> Column:
        return F.when(F.col("has_body"), c)

    out = out.select(
        "*",
        xml_text(F.col("_env.header.resultCode")).alias("result_code"),
        when_body(parse_int(xml_text(b["totalCount"]))).alias("total_count"),
        when_body(parse_int(xml_text(b["numOfRows"]))).alias("num_of_rows"),
        when_body(parse_int(xml_text(b["pageNo"]))).alias("page_reported"),
        when_body(F.coalesce(F.size(b["items"]["item"]), F.lit(0))).alias("_n"),
        when_body(b["items"]["item"]).alias("items"),
    )
    out = out.withColumn("item_count", F.when(F.col("_n") < 0, 0).otherwise(F.col("_n")))
    valid = (F.col("http_status") == 200) & F.col("has_body") if "http_status" in pages.columns else F.col("has_body")
    return out.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_env", "_n")


def page_records(decoded: DataFrame, keep: tuple[str, ...] = ("attempt_id",)) -> DataFrame:
    """One row per item element of every valid page: ``keep``, ``item_no`` and the sixteen fields.

    Field text has XML entities decoded and surrounding ASCII white space removed; empty is null.
    """
    rows = decoded.filter(F.col("valid")).select(*keep, F.posexplode("items").alias("_pos", "_rec"))
    return rows.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("item_no"),
        *[xml_text(F.col("_rec")[f]).alias(f) for f in RECORD_FIELDS],
    )


def failure_reason() -> Column:
    """Why an attempt is not a valid response: network, http, malformed or error_envelope."""
    return (
        F.when(F.col("http_status").isNull(), F.lit("network"))
        .when(F.col("http_status") != 200, F.lit("http"))
        .when(~F.col("well_formed"), F.lit("malformed"))
        .when(~F.col("has_body"), F.lit("error_envelope"))
    )


def assemble_pages(decoded: DataFrame, by: tuple[str, ...] = (), counts: dict[str, Column] | None = None) -> DataFrame:
    """One row per requested ``(deal_ymd, lawd_cd, page_no)`` of the decoded attempts of one run.

    ``attempts`` counts them; ``attempt_id``, ``total_count``, ``page_size`` and ``records`` belong to
    the chosen response (latest valid ``requested_at``, ties: greatest ``attempt_id``) and are null when
    none is valid.  ``counts`` names further conditions whose attempts are counted.  ``valid_at`` is the time of the first valid response.  ``last`` holds the latest attempt's ``attempt_id, http_status, requested_at, reason``.
    """
    chosen = F.max(F.when(F.col("valid"), F.struct(
        "requested_at", "attempt_id", "total_count", F.col("num_of_rows").alias("page_size"),
        F.col("item_count").alias("records"))))
    last = F.max(F.struct("requested_at", "attempt_id", "http_status", failure_reason().alias("reason")))
    agg = decoded.groupBy(*by, *PAGE).agg(
        F.count(F.lit(1)).alias("attempts"), chosen.alias("c"), last.alias("last"),
        F.min(F.when(F.col("valid"), F.col("requested_at"))).alias("valid_at"),
        *[F.count_if(condition).alias(name) for name, condition in (counts or {}).items()])
    return agg.select(
        *by, *PAGE, "attempts",
        F.col("c.attempt_id"), F.col("c.total_count"), F.col("c.page_size"), F.col("c.records"),
        "valid_at",
        "last",
        *(counts or {}),
    )


def expected_pages(total_count: str, page_size: str) -> Column:
    """How many pages a unit has by the counts of its first page; at least one."""
    return F.greatest(F.lit(1), F.ceil(F.try_divide(F.col(total_count), F.col(page_size)))).cast("int")


def unit_completeness(assembled: DataFrame, by: tuple[str, ...] = (), sums: tuple[str, ...] = ()) -> DataFrame:
    """Per unit: page 1's ``total_count`` and ``page_size``, the ``expected_pages``, how many of
    those pages have a chosen response (``valid_pages``), their ``records`` and ``complete``.

    A unit whose page 1 has no chosen response is incomplete with null counts.  ``first_bad_page`` is
    the first of pages ``1..expected_pages`` without a valid response, or else the first with fewer
    records than its share of the total (null if there is none), and
    ``completed_at`` is when the last of the unit's pages first arrived, when complete; requesting a page again
    does not move it.  ``sums`` names columns of the pages that are added up for each unit.
    """
    w = Window.partitionBy(*by, *UNIT)
    p1 = F.when(F.col("page_no") == 1, F.struct("total_count", "page_size", "attempt_id"))
    with_p1 = assembled.withColumn("_p1", F.max(p1).over(w))
    expected = expected_pages("_p1.total_count", "_p1.page_size")
    with_p1 = with_p1.withColumn("_expected", F.when(F.col("_p1.attempt_id").isNotNull(), expected))
    in_range = F.col("page_no").between(F.lit(1), F.col("_expected"))
    ok = in_range & F.col("attempt_id").isNotNull()
    # the valid pages have the numbers 1, 2, 3... up to the first gap
    nth = F.sum(F.when(ok, 1).otherwise(0)).over(w.orderBy("page_no"))
    with_p1 = with_p1.withColumn("_nth", nth)
    share = F.least(F.col("_p1.page_size"), F.col("_p1.total_count") - F.col("_p1.page_size") * (F.col("page_no") - 1))
    agg = with_p1.groupBy(*by, *UNIT).agg(
        F.first("_p1", ignorenulls=True).alias("p1"),
        F.first("_expected", ignorenulls=True).alias("expected_pages"),
        F.count(F.when(ok, 1)).alias("_valid"),
        F.sum(F.when(ok, F.col("records"))).alias("_records"),
        F.min(F.when(ok & (F.col("page_no") != F.col("_nth")), F.col("_nth"))).alias("_gap"),
        F.min(F.when(ok & (F.col("records") < share), F.col("page_no"))).alias("_short_page"),
        F.max(F.when(ok, F.col("valid_at"))).alias("completed_at"),
        *[F.sum(c).alias(c) for c in sums],
    )
    has_p1 = F.col("expected_pages").isNotNull()
    valid_pages = F.when(has_p1, F.col("_valid").cast("int"))
    records = F.when(has_p1, F.coalesce(F.col("_records"), F.lit(0)).cast("int"))
    complete = has_p1 & (valid_pages == F.col("expected_pages")) & (records == F.col("p1.total_count"))
    missing = F.coalesce("_gap", F.when(F.col("_valid") < F.col("expected_pages"), F.col("_valid") + 1)).cast("int")
    return agg.select(
        *by, *UNIT,
        F.col("p1.total_count").alias("total_count"),
        F.col("p1.page_size").alias("page_size"),
        F.col("expected_pages"),
        valid_pages.alias("valid_pages"),
        records.alias("records"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.when(~has_p1, F.lit(1)).otherwise(F.coalesce(missing, "_short_page")).alias("first_bad_page"),
        F.when(complete, F.col("completed_at")).alias("completed_at"),
        *sums,
    )
