"""clickflow: e-commerce event-log analytics on Apache Spark.

The library turns raw shop event logs (user behaviour, user-action messages,
web access lines, logins, app-marketing events, ad clicks, orders and payment
receipts) into leaderboards, traffic counts, marketing and ad statistics with a
daily click cap, failed-login alerts, order-timeout verdicts and payment
reconciliation.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation.  Event time is always UTC.

Layout:

* ``sources``    readers for tables, text logs and topic messages
* ``functions``  column expressions (predicates, hashing, formatting)
* ``operators``  windowed counts, ranking, sequence scans, patterns, joins
* ``plans``      the named jobs, each taking ``(spark, data_dir)``
* ``sinks``      result tables, keyed replacement, exports
* ``streaming``  Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
