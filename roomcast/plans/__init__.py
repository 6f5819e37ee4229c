"""Named queries: functions of ``(spark, data_dir)`` that run over a directory of input tables.

Queries that write data use a scratch warehouse and read their results back from it, so the input
directory is never modified. ``sql/`` contains equivalent plain SQL queries for the tests.
"""
