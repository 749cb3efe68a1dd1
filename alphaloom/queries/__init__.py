"""Predefined jobs over the input tables. Each takes a Spark session and the data directory and returns a DataFrame.

Jobs that write output use a new scratch directory under ``spark.checkpoint.dir``. Where a result can be expressed
in SQL, ``<module>_sql`` defines a DuckDB reference query under the job's uppercase name, and the tests compare the two.
"""
