"""Predefined report queries for the corpus operators, each a function of ``(spark, data_dir)``.

Queries that can be expressed in DuckDB have the equivalent SQL defined alongside them.
"""
