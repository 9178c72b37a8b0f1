"""Predefined queries over the declared sources. Each takes a SparkSession and the data directory.

Queries are paired with reference implementations in plain DuckDB SQL, not optimized for scale. The
reference SQL documents a query's semantics, and the tests compare the two results.
"""
