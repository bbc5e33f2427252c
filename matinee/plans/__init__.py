"""Batch jobs. Each takes a SparkSession and the location of the collections, and returns a DataFrame.

Jobs write any output under ``output_dir``, which defaults to a new folder in ``spark.checkpoint.dir``. Each module
has a ``<module>_sql`` companion with DuckDB reference queries for its exact jobs; tests check that the results match.
"""
