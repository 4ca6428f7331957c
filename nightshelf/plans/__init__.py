"""Predefined jobs and reports over a directory of Parquet tables.

Each plan takes a Spark session and the directory and returns a DataFrame. Plans that write use a
new directory under `spark.checkpoint.dir`, and plans that publish use a mock PIM unless documented
otherwise. Each module has a matching `*_sql.py` with equivalent DuckDB queries; the tests compare
their results.
"""
