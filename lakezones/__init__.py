"""lakezones: an e-commerce data lake on Spark.

Raw inputs (transactions, ad campaigns, server logs, social posts, user
actions and catalogue exports) arrive as files or topic messages, land in a
raw zone partitioned by day, are cleansed into typed, deduplicated tables and
feed reports.  Every step is a DataFrame plan, so Catalyst and AQE choose the
physical strategy and the same code runs on one machine or a large cluster.

Package layout:

* ``functions``  column expressions (value parsing, log line fields, literals)
* ``operators``  generic DataFrame -> DataFrame operators (dedup, top-k, ...)
* ``sources``    readers for tables, files, the raw and cleansed zones
* ``sinks``      writers for the raw zone, cleansed zone and ledgers
* ``plans``      the jobs and reports, one module per dataset
* ``streaming``  Structured Streaming versions of ingest and reports
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
