"""End-to-end batch jobs.

Each job takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables, and returns its result
as a DataFrame. Jobs that write output also take ``output_dir``; if it is omitted, they write to a
temporary directory that exists for the lifetime of the Spark application.

Each ``*_sql`` module contains DuckDB SQL reference queries for the corresponding job module, which the
tests use to verify results independently.
"""
