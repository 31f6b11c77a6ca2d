"""Built-in jobs for the clinical database that every tenant runs.

Each job takes a Spark session and the directory containing the tables, and returns a DataFrame.
Jobs that persist data write to a new warehouse under ``spark.checkpoint.dir`` and return the data read back
from it. Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""
