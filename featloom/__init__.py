"""featloom: keyed feature engineering on Spark DataFrames.

The library turns raw logs, listing tables, text exports, JSON lines, key/value
snapshots and message feeds into keyed feature tables.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from ``pyspark.sql.functions``
so that Catalyst plans, prunes and pushes down the whole job.

Subpackages:

* ``functions`` - column expressions: cell splitting, strict number parsing,
  JSON path extraction, rates and scores.
* ``sources``   - readers for text, delimited text, JSON lines, catalog
  tables, day partitions, JDBC and key/value snapshots.
* ``operators`` - projections, filters, fills, joins, aggregations, windows
  and multi-dimensional encoders.
* ``sinks``     - delimited files, catalog tables, JDBC, key/value exports,
  taps and keyed merges.
* ``streaming`` - Structured Streaming feeds, latest-value state, keyed store,
  expiry, fan-out and batched writes.
* ``plans``     - end-to-end jobs over the house-listing tables.
* ``cli``       - run one job from the command line and write its result.
"""

__version__ = "0.1.0"
