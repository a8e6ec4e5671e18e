"""tallyflow: batch and streaming analytics jobs written as Spark DataFrame plans.

Subpackages:

* ``functions``  column expressions (tokenising, line parsing, title parsing,
  packed counters, log cleaning, HTML titles) usable in batch and streams;
* ``operators``  DataFrame-to-DataFrame building blocks (grouped top-N, global
  positions, running totals, skew-safe aggregation and joins, counters);
* ``sources``    file, catalog, JDBC, wide-column and message-log input/output;
* ``streaming``  Structured Streaming jobs, sinks and stateful operators;
* ``plans``      the named jobs: each takes ``(spark, tables_dir)`` and returns
  a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
