"""Daily market-data warehouse on Spark.

Landed vendor price bars and macro-series payloads go in; a cleaned raw layer,
staging tables, time-series features, a star schema and market analytics come
out, every step a lazy DataFrame plan that Catalyst optimises end to end.

Layout:

* ``sources``    reading landed tables, the warehouse folder, idempotent writes
* ``functions``  Column-level building blocks (ticker spelling, safe statistics)
* ``operators``  DataFrame -> DataFrame steps: ingest, staging, features,
                 marts, analytics, dashboard statistics, quality checks
* ``plans``      jobs that wire sources to operators: full and incremental
                 refresh, the daily run and one job per published query
* ``streaming``  Structured Streaming ingest of landing folders
"""

__version__ = "0.1.0"
