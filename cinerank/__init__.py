"""cinerank: ratings analytics and recommendation jobs on Spark.

The package turns a raw movie-rating log into a clean ratings table, profiles
it, splits it reproducibly, trains and tunes explicit-feedback ALS models,
evaluates them and produces per-user recommendations next to a popularity
baseline.  Every operator is a DataFrame-in, DataFrame-out function that runs
on the caller's SparkSession; nothing grows on the driver.

Layout:

* ``sources``    - readers with declared schemas (Parquet tables, CSV files,
  uploaded CSV lines, recommendation requests).
* ``functions``  - reusable column expressions (validation rules, hash
  buckets, UTC dates) and the size-checked join helper.
* ``operators``  - the relational building blocks: cleaning, profiling,
  splitting, the ALS model, evaluation, tuning, recommendation, data quality
  and approximate statistics.
* ``plans``      - end-to-end jobs over a folder of tables; each takes
  ``(spark, tables_dir)`` and returns a DataFrame, writing its side tables
  where the job calls for it.
* ``streaming``  - Structured Streaming versions of the rating-log jobs.
"""

__version__ = "0.1.0"
