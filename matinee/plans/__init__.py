"""Runnable jobs: functions that take ``(spark, data_dir)``, read that directory and return a DataFrame.

Jobs that persist tables accept a ``store_dir``, which defaults to a scratch directory that lasts for the
lifetime of the Spark application. The ``*_sql`` modules provide DuckDB reference queries for the tests.
"""
