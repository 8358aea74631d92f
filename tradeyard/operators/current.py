"""Resolve which landed version of each load unit is current.

A load unit is one month (``deal_ymd``) and one district (``lawd_cd``).  A unit can be landed many
times; the latest ``landed_at`` wins and ties go to the greatest id.  Resolution is an aggregate of
``max(struct(landed_at, id))`` per unit: it runs partial before the shuffle and moves only the narrow
key columns, never the documents or records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeyard.operators.clean import clean_trade_records

UNIT: tuple[str, str] = ("deal_ymd", "lawd_cd")


def current_versions(versions: DataFrame, id_col: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per unit with the id, ``landed_at`` and ``extra`` columns of its current version,
    plus ``versions``, the number of versions the unit has."""
    newest = F.max(F.struct("landed_at", id_col, *extra)).alias("v")
    agg = versions.groupBy(*UNIT).agg(newest, F.count(F.lit(1)).alias("versions"))
    return agg.select(*UNIT, F.col("v.landed_at"), F.col(f"v.{id_col}"), *[F.col(f"v.{c}") for c in extra],
                      "versions")


def flag_current(versions: DataFrame, id_col: str, flag: str = "current") -> DataFrame:
    """Add a boolean ``flag``: no other version of the same unit is later (ties: greater id).

    The newest version per unit is an aggregate over the narrow key columns, joined back by unit.  It is
    broadcast, some 70 bytes for each month and district, so the wide rows (whole documents) are never
    shuffled or sorted.  The flag is computed from the joined column, so a later filter on it (or a check
    that names it) cannot be evaluated below the join.
    """
    newest = versions.groupBy(*UNIT).agg(F.max(F.struct("landed_at", id_col)).alias("_newest"))
    joined = versions.join(F.broadcast(newest), list(UNIT), "left")
    return joined.withColumn(flag, F.struct("landed_at", id_col) == F.col("_newest")).drop("_newest")


def current_landings(landings: DataFrame) -> DataFrame:
    """The current landing of every unit: ``deal_ymd, lawd_cd, landed_at, landing_id, versions``."""
    return current_versions(landings, "landing_id")


def earliest_landings(landings: DataFrame) -> DataFrame:
    """The first landing of every unit (earliest ``landed_at``, ties: smallest ``landing_id``)."""
    first = F.min(F.struct("landed_at", "landing_id")).alias("v")
    return landings.groupBy(*UNIT).agg(first).select(*UNIT, "v.landed_at", "v.landing_id")


def items_of(landing_ids: DataFrame, items: DataFrame) -> DataFrame:
    """Trade items of the given landings, tagged with the landing's unit.

    ``landing_ids`` holds ``landing_id, deal_ymd, lawd_cd``, one row for each month and district.  It is
    broadcast, so the raw records are not shuffled before they are cleaned, and one huge landing stays spread
    over the tasks that read it.
    """
    return items.join(F.broadcast(landing_ids.select("landing_id", *UNIT)), "landing_id", "inner")


def current_items(landings: DataFrame, items: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Trade items of the current landing of each unit, tagged with ``deal_ymd`` and ``lawd_cd``.

    With ``months``, only those units are read: the month filter reaches the landings scan.
    """
    if months is not None:
        landings = landings.filter(F.col("deal_ymd").isin(months))
    return items_of(current_landings(landings), items)


def current_cleaned(landings: DataFrame, items: DataFrame, months: list[str] | None = None) -> DataFrame:
    """``clean_trade_records`` over the current landings, with ``deal_ymd`` and ``lawd_cd`` kept."""
    return clean_trade_records(current_items(landings, items, months),
                               keep=("landing_id", "page_no", *UNIT))
