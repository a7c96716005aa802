"""Predefined queries over a folder of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent queries
in plain DuckDB SQL, which the tests use as reference implementations.
"""
