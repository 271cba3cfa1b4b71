"""Predefined analyses of a retailer's tables, each a function of ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per table. Itemsets are returned as comma-separated
strings. A ``<name>_sql`` module provides the DuckDB reference queries used to test ``<name>``.
"""
