"""quarry: composable PySpark jobs for retail, flight, learning-sample and text tables.

Every job is an ordinary DataFrame plan: it reads Parquet (or the raw files a
team receives), lets Catalyst prune and push down, and leaves physical
choices to Spark and adaptive execution.  Sub-packages:

- ``sources``    readers and writers (CSV, JSON, Parquet, ORC, text, JDBC) and raw-text parsing
- ``functions``  column expressions for strings, dates, numbers, nested values and user functions
- ``operators``  table operators: joins, aggregates, ranks, tiles, ordering, sampling, profiling
- ``features``   Spark ML feature preparation, scaling, vectors and model scoring
- ``streaming``  Structured Streaming jobs over daily file drops
- ``plans``      the named jobs, one function per job taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
