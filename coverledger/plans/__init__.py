"""Spark jobs, grouped by business domain.

Each module exposes up to three layers: DataFrame transformations; jobs that also take an output
directory, publish to it and return a ``JobResult``; and standard reports with the signature
``(spark, data_dir)``, which run with default parameters on the tables in a data directory and
write any output to scratch space.

Each package's ``sql_spec`` module reimplements its standard reports in DuckDB SQL for the tests.
"""
