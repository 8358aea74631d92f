"""The raw JSON zone: one API envelope document per load unit.

Layout: ``<root>/apartment_trade/deal_ymd=<yyyyMM>/lawd_cd=<code>/``, one document per unit directory.
Writing uses dynamic partition overwrite keyed by the unit, so a rewrite replaces exactly the units in
the batch and leaves every other unit alone; an empty unit is written with an empty record list so it
replaces old records too.  Text is written as UTF-8 without escaping non-ASCII characters, and null
fields are left out of a record, as the API does.

A document is written line by line, one record to a line, so that no task ever holds a whole unit.  Its
first line says when it was landed, because a zone that is copied or restored gets new file times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ZONE = "apartment_trade"
UNIT: tuple[str, str] = ("deal_ymd", "lawd_cd")

# Time with its zone offset, whatever the session's time zone is.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_LANDED_AT = r'\A\{"landedAt":"([^"]+)"'


def zone_path(root: str) -> str:
    return f"{root.rstrip('/')}/{ZONE}"


def unit_documents(units: DataFrame, records: DataFrame) -> DataFrame:
    """The lines of one JSON document per unit (``deal_ymd, lawd_cd, value``), for ``write_documents``.

    ``units`` has ``deal_ymd, lawd_cd, total_count, page_size``; ``records`` has the unit columns,
    ``page_no``, ``item_no`` and ``record`` (a string map).  A document is the API envelope
    ``response{header, body{items{item}, totalCount, numOfRows, pageNo}}``: a line that opens it, its records in
    page order, then position, and a line that closes it.  Units without records get an empty list.
    """
    opening = F.concat(
        F.lit('{"landedAt":"'), F.date_format(F.current_timestamp(), _TIME_FORMAT),
        F.lit('","response":{"header":{"resultCode":"000","resultMsg":"OK"},"body":{"items":{"item":['))
    counts = F.struct(F.col("total_count").cast("string").alias("totalCount"), F.col("page_size").cast("string").alias("numOfRows"),
                      F.lit("1").alias("pageNo"))
    closing = F.concat(F.lit("]},"), F.substr(F.to_json(counts), F.lit(2)), F.lit("}}"))
    frame = F.inline(F.array(*[
        F.struct(F.lit(part).alias("part"), F.lit(0).alias("page_no"), F.lit(0).alias("item_no"), text.alias("value"))
        for part, text in ((0, opening), (2, closing))]))
    kept = F.map_filter("record", lambda k, v: v.isNotNull())
    lines = units.select(*UNIT, frame).unionByName(records.select(
        *UNIT, F.lit(1).alias("part"), "page_no", "item_no", F.to_json(kept).alias("value")))
    order = [*UNIT, "part", "page_no", "item_no"]
    place = F.row_number().over(Window.partitionBy(*UNIT).orderBy(*order[2:]))
    follows = (F.col("part") == 1) & (F.col("place") > 2)  # place 1 is the opening line
    text = F.concat(F.when(follows, F.lit(",")).otherwise(F.lit("")), F.col("value"))
    return lines.withColumn("place", place).sortWithinPartitions(*order).select(*UNIT, text.alias("value"))


def record_map(fields: Sequence[str]) -> Column:
    """A string map of the named record columns; null values are left out when written."""
    return F.create_map(*[x for f in fields for x in (F.lit(f), F.col(f))])


def write_documents(lines: DataFrame, root: str) -> None:
    """Write the documents of ``unit_documents``, replacing each unit's earlier document.

    The lines come dealt by unit and sorted, so one task streams each unit into exactly one file.
    """
    (
        lines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "none")
        .partitionBy(*UNIT)
        .text(zone_path(root))
    )


def month_paths(root: str, months: Sequence[str]) -> list[str]:
    return [f"{zone_path(root)}/deal_ymd={m}" for m in months]


def read_documents(spark: SparkSession, root: str, months: Sequence[str] | None = None) -> DataFrame:
    """Read raw documents as text: ``deal_ymd, lawd_cd, path, landed_at, doc``, one row per file.

    Each file is read whole (multi-line JSON cannot be split), so scan parallelism is one task per
    unit.  Only the requested months' directories are listed.  The unit comes from the directory names
    and stays a string, so a code such as ``01110`` keeps its leading zero.  Documents of other tools do not
    say when they were landed; the time of their file counts.
    """
    paths = month_paths(root, months) if months else [zone_path(root)]
    text = spark.read.option("recursiveFileLookup", "true").text(paths, wholetext=True)
    path = F.col("_metadata.file_path")
    said = F.regexp_extract(F.substring("value", 1, 100), _LANDED_AT, 1).try_cast("timestamp")
    return text.select(
        F.regexp_extract(path, r"deal_ymd=([^/]+)", 1).alias("deal_ymd"),
        F.regexp_extract(path, r"lawd_cd=([^/]+)", 1).alias("lawd_cd"),
        path.alias("path"),
        F.coalesce(said, F.col("_metadata.file_modification_time")).alias("landed_at"),
        F.col("value").alias("doc"),
    )
