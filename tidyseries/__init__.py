"""tidyseries: Spark jobs that turn wide count crosstabs into tidy monthly series.

The package reshapes crosstab exports delivered as raw CSV lines into tidy
counts, rolls them up into monthly series per area, derives descriptive
reports, and backtests a random-forest model on the latest year.  Every
operator is a function from DataFrames to DataFrames built on Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.

Subpackages:

* ``functions`` - column expressions (label cleaning, CSV cell splitting,
  number parsing, month names).
* ``sources`` - readers for the raw line tables and writers for Parquet and
  single-file CSV exports.
* ``operators`` - reshaping, rollups, reports, splits, features, the forest
  and evaluation.
* ``plans`` - end-to-end jobs that chain operators and write their outputs.
* ``streaming`` - Structured Streaming versions of the ingest and rollup jobs.
* ``catalog`` - one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
