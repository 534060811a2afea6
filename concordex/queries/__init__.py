"""Predefined queries, each a function of ``(spark, data_dir)`` over a directory of input tables.

Queries that run a job use a fresh store in scratch space and return what the job wrote. Each module has a companion
``*_sql`` module with the equivalent DuckDB SQL; the tests compare their results.
"""
