"""Predefined analyses over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

They run the jobs and operators with fixed parameters and write any output to a new directory under
``spark.checkpoint.dir``. Input tables are exported to the required format for file-based jobs and replayed for
streaming jobs. The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
