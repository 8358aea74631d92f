"""Spark jobs that turn a monthly, paged apartment-sale feed into clean, partitioned tables.

The package is organised by kind of work:

* ``tradeyard.functions`` -- ``Column -> Column`` helpers (field cleaning, XML paging fields).
* ``tradeyard.operators`` -- ``DataFrame -> DataFrame`` steps (cleaning, flattening, current-version
  resolution, paging checks).
* ``tradeyard.sources`` -- readers and writers (source tables, raw JSON zone, curated Parquet,
  catalog table, live API fetch).
* ``tradeyard.plans`` -- composite jobs and reports built from the above.
* ``tradeyard.streaming`` -- Structured Streaming variants of the curation jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
