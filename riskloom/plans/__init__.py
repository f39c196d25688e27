"""Batch jobs.

Each module has two kinds of entry point. Jobs take DataFrames and an output location. Queries take
``(spark, data_dir)``, run a job or an operator on the input tables in a data directory, and return the result;
any writes go to scratch space. ``<module>_sql`` holds the equivalent DuckDB reference queries used by the tests.
"""
