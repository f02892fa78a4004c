"""Predefined analyses over a directory of Parquet tables, each callable as ``f(spark, data_dir)``.

Plans that also write files take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB
queries, and the tests compare their results.
"""
