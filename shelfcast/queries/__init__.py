"""Predefined queries over a folder of raw Parquet tables.

Each query takes a SparkSession and the folder path, and returns a DataFrame. Queries that write
tables use a new folder under `spark.checkpoint.dir`; `shelfcast.plans` provides the same jobs for
a persistent warehouse. `sql/` contains reference SQL for most queries, used to verify their
results in tests.
"""
