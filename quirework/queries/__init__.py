"""Predefined queries over an archive's Parquet tables, each a function of ``(spark, folder)``.

Where a query can be expressed in plain SQL, its reference SQL follows the function, in DuckDB's
dialect and written for clarity rather than speed. Tests validate each query against that SQL.
"""
