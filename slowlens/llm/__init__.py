"""Operators for preparing training data for language models.

Each module holds one operator with its own interface on DataFrames, and a job
of ``(spark, tables)`` that runs it over a whole table.
"""
