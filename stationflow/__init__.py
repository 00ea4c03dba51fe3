"""stationflow: weather-station observations as Spark DataFrame jobs.

The package turns captured provider payloads into flat observations, moves
them through a topic into a date-partitioned raw table, and computes per-city
statistics, hour-of-day trends, temperature outliers and dashboard datasets.

Layers:

* ``functions``  column expressions (time parsing, exact rounding, JSON typing)
* ``sources``    readers and writers (Parquet tables, raw JSON Lines, results, topic)
* ``operators``  lazy ``DataFrame -> DataFrame`` transformations
* ``plans``      batch jobs that chain operators and write their outputs
* ``streaming``  Structured Streaming versions of landing, normalising and windows
* ``jobs``       one entry point per query, each taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
