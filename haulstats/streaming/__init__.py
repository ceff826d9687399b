"""Structured Streaming jobs that update results incrementally as data arrives.

Each job is a class that runs on any streaming DataFrame with the expected schema. A companion function
taking ``(spark, data_dir)`` replays a stored table through the job and returns the final result.

Stops can arrive weeks late and must still be counted, so no job uses a watermark. Small state is kept
in Spark's state store. Aggregates that grow with the data are kept in the result table itself, and
each batch is merged into it.

Each ``*_sql`` module provides DuckDB reference queries for the final results of the matching module.
The tests use them as an independent check.
"""
