"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Where a query has a DuckDB SQL equivalent, that reference SQL is defined as a constant next to
the function, and the tests compare their results.
"""
