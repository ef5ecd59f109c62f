"""matchday: league standings and match-feed analytics on Spark.

The library turns football match records into ranked season tables, champions and
related reports. Every operator is a lazy function from DataFrame to DataFrame built on
the Spark DataFrame API, so Catalyst can prune columns, push filters into the scans and
plan the shuffles. Readers and writers take paths as arguments.

Subpackages:

* ``functions`` -- column expressions (result flags, date parsing, CSV field splitting,
  team-name keys).
* ``sources`` -- the match feed, the archived CSV exports, CSV files and the
  season-partitioned Parquet store.
* ``operators`` -- preparation, totals, ranking, data-quality checks, cleaning and the
  analyses built on the curated match table.
* ``plans`` -- complete jobs that read a folder of tables and return a result.
* ``streaming`` -- Structured Streaming forms of the feed jobs.
"""

__version__ = "0.1.0"
