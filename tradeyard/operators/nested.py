"""Flatten raw JSON documents of the API envelope into one row per trade record.

A raw document is one unit's API response, ``response.body.items.item``, where ``item`` is a list
for several records, a bare object for one, and absent or null for none.  A document is corrupt when its
text is not exactly one JSON value.  Any other document counts, even one that holds no envelope at all; it
has no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeyard.schema import RAW_DOCUMENT_SCHEMA, RECORD_FIELDS, RECORD_MAP

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The document between the brackets of a list, with a mark behind it.
_MARKED_LIST = T.StructType([
    T.StructField("docs", T.ArrayType(T.StructType([*RAW_DOCUMENT_SCHEMA, T.StructField("mark", T.LongType())]))),
    T.StructField("_corrupt_record", T.StringType()),
])

# Where the envelope keeps what curation reads.
_ITEM, _TOTAL, _ROWS = (f"$.response.body.{name}" for name in ("items.item", "totalCount", "numOfRows"))


def _parse_marked(doc: Column) -> Column:
    """Parse ``doc`` as the first of two list elements, the second being a mark made of its hash.

    The parser stops at the end of the first value it meets.  Only if the text is one complete JSON value and
    nothing else has the list two elements with the mark as the last.
    """
    text = F.concat(F.lit('{"docs":['), doc, F.lit(',{"mark":'), F.xxhash64(doc).cast("string"), F.lit("}]}"))
    return F.from_json(text, _MARKED_LIST, _JSON_OPTIONS)


def _is_json(doc: Column) -> Column:
    """Whether any text is exactly one JSON value: an object made of it and a mark has these two members."""
    mark = F.xxhash64(doc).cast("string")
    members = F.from_json(F.concat(F.lit('{"doc":'), doc, F.lit(',"'), mark, F.lit('":1}')), "map<string,string>", _JSON_OPTIONS)
    return F.coalesce(F.map_keys(members) == F.array(F.lit("doc"), mark), F.lit(False))


def records_from_item_text(item: Column) -> Column:
    """Records of an ``item`` value given as JSON text: a list, one object, or null/absent -> ``[]``."""
    head = F.substring(F.regexp_replace(item, r"^\s+", ""), 1, 1)
    return (
        F.when(head == "[", F.from_json(item, T.ArrayType(RECORD_MAP)))
        .when(head == "{", F.array(F.from_json(item, RECORD_MAP)))
        .otherwise(F.array().cast(T.ArrayType(RECORD_MAP)))
    )


def parse_documents(docs: DataFrame, text_col: str = "doc") -> DataFrame:
    """Parse raw documents.  Adds ``corrupt``, ``shape``, ``records``, ``item_count``, ``total_count``.

    ``shape`` is ``corrupt``, ``none`` (items null or absent), ``one`` (an object) or ``many`` (a
    list).  ``records`` is an array of string maps, so fields unknown to curation are kept.

    Documents are parsed once with ``item`` declared as a list.  Only a document that does not fit
    that schema -- one with a single record or an unusual envelope, or one that is not valid JSON -- is looked at
    again, value by value.  Both looks stand behind an explode of one element, so that no later filter can
    repeat them.
    """
    doc = F.col(text_col)
    out = docs.select("*", F.explode(F.array(_parse_marked(doc))).alias("_parsed"))
    envelope = F.get("_parsed.docs", F.lit(0))
    fits = (F.col("_parsed._corrupt_record").isNull() & (F.size("_parsed.docs") == 2) & envelope.isNotNull()
            & (F.get("_parsed.docs", F.lit(1))["mark"] == F.xxhash64(doc)))
    out = out.withColumn("_fits", F.coalesce(fits, F.lit(False)))
    values = [F.get_json_object(doc, path).alias(name) for name, path in (("item", _ITEM), ("total", _TOTAL), ("rows", _ROWS))]
    again = F.when(~F.col("_fits"), F.struct(_is_json(doc).alias("is_json"), *values))
    out = out.select("*", F.explode(F.array(again)).alias("_again"))
    out = out.withColumn("corrupt", F.when(F.col("_fits"), F.lit(False)).otherwise(~F.col("_again.is_json")))
    body = envelope["response"]["body"]
    listed = body["items"]["item"]
    shape = (
        F.when(F.col("corrupt"), F.lit("corrupt"))
        .when(listed.isNotNull() & F.col("_fits") | F.startswith("_again.item", F.lit("[")), F.lit("many"))
        .when(F.startswith("_again.item", F.lit("{")), F.lit("one"))
        .otherwise(F.lit("none"))
    )
    records = F.when(F.col("_fits"), F.coalesce(listed, F.array().cast(T.ArrayType(RECORD_MAP)))).when(
        ~F.col("corrupt"), records_from_item_text(F.col("_again.item")))

    def number(fitting: Column, name: str) -> Column:
        return F.when(F.col("_fits"), fitting).when(~F.col("corrupt"), F.col(f"_again.{name}")).try_cast("int")

    return (
        out.withColumn("shape", shape)
        .withColumn("records", records)
        .withColumn("item_count", F.when(~F.col("corrupt"), F.size("records")))
        .withColumn("total_count", number(body["totalCount"], "total"))
        .withColumn("num_of_rows", number(body["numOfRows"], "rows"))
        .drop("_parsed", "_fits", "_again")
    )


def fail_on_corrupt(parsed: DataFrame, path_col: str = "path") -> DataFrame:
    """Make the job fail, naming the file, when a corrupt document that is ``current`` reaches it.

    The condition names ``current`` itself, so it holds even if the optimizer evaluates the check
    before an earlier filter on ``current``.  Corrupt documents that are not current are dropped.
    The check is a filter evaluated inside the same job, so it costs no extra pass; a failing task
    aborts the job before any output commits.
    """
    check = F.when(
        F.col("corrupt") & F.col("current"),
        F.raise_error(F.concat(F.lit("raw document is not valid JSON: "), F.col(path_col))),
    ).otherwise(~F.col("corrupt"))
    return parsed.filter(check.cast("boolean"))


def explode_records(parsed: DataFrame, keep: tuple[str, ...] = ("deal_ymd", "lawd_cd")) -> DataFrame:
    """One row per record: ``keep`` columns, ``item_no`` from 1 and the sixteen raw string fields.

    Documents with no records emit no rows (``posexplode``, not ``posexplode_outer``).
    """
    exploded = parsed.select(*keep, F.posexplode("records").alias("_pos", "_rec"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("item_no"),
        *[F.col("_rec")[f].alias(f) for f in RECORD_FIELDS],
    )
