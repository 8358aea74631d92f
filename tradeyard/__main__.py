"""Command-line entry point for the scheduled jobs.

    python -m tradeyard daily    --tables T --raw R --curated C --set-aside S --run RUN [--at TIME]
    python -m tradeyard refresh  --tables T --raw R --curated C --set-aside S --run RUN --month 202612
    python -m tradeyard backfill --tables T --raw R --curated C --set-aside S --run RUN --first M1 --last M2
    python -m tradeyard rebuild  --tables T --curated C --set-aside S
    python -m tradeyard curate   --raw R --curated C --set-aside S --first M1 --last M2

``daily``, ``refresh`` and ``backfill`` read a recorded fetch run.  With ``--fetch-into F`` they first
request the run from the live API, with the key in the environment variable TRADE_API_KEY, and record it
in the table at F.  ``--catalog-table NAME`` keeps a catalog table over the curated location up to date.

The Spark session comes from the environment (``spark-submit`` settings or a local default); every
path is a Hadoop URI.  A failed check or write ends the process with a non-zero status.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tradeyard.plans import curate, refresh
from tradeyard.sources import live_api
from tradeyard.sources.tables import Tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tradeyard")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("daily", "refresh", "backfill", "rebuild", "curate"):
        s = sub.add_parser(name)
        if name != "curate":
            s.add_argument("--tables", required=True, help="folder of the source tables")
        s.add_argument("--curated", required=True, help="curated table location")
        s.add_argument("--set-aside", required=True, help="location for rows dated outside their month")
        s.add_argument("--catalog-table", help="catalog table that shows the curated location")
        if name != "rebuild":
            s.add_argument("--raw", required=True, help="raw JSON zone root")
        if name not in ("rebuild", "curate"):
            s.add_argument("--run", required=True, help="fetch run id")
            s.add_argument("--fetch-into", help="request the run from the live API and record it in this table")
    sub.choices["daily"].add_argument("--at", help="run time, ISO-8601 (default: now, UTC)")
    sub.choices["refresh"].add_argument("--month", required=True)
    for name in ("backfill", "curate"):
        sub.choices[name].add_argument("--first", required=True)
        sub.choices[name].add_argument("--last", required=True)
    return p


def connect_live(request: dict) -> live_api.Transport:
    return live_api.http_transport(os.environ["TRADE_API_KEY"])


def main(argv: list[str] | None = None, connect: Callable[[dict], live_api.Transport] = connect_live) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tradeyard-{args.job}").getOrCreate()
    if args.job == "rebuild":
        t = Tables(spark, args.tables)
        curate.publish(spark, curate.history_batches(t), args.curated, args.set_aside,
                       curate.month_range(curate.HISTORY_START, curate.HISTORY_END), allow_clear=True, table=args.catalog_table)
        return 0
    if args.job == "curate":
        curate.curate_raw_files(spark, args.raw, curate.month_range(args.first, args.last), args.curated, args.set_aside, args.catalog_table)
        return 0
    ws = refresh.Workspace(args.raw, args.curated, args.set_aside)
    if args.job == "daily":
        at = args.at or datetime.now(timezone.utc).isoformat()
        months = [refresh.previous_month(at)]
    elif args.job == "refresh":
        months = [args.month]
    else:
        months = curate.month_range(args.first, args.last)
    if args.fetch_into:
        published = refresh.fetch_and_refresh_months(spark, args.tables, months, args.run, args.fetch_into, connect, ws, args.catalog_table)
    else:
        published = refresh.refresh_months(spark, args.tables, months, args.run, ws, table=args.catalog_table)
    print(f"published {published.count()} rows for {', '.join(months)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
