"""Named queries. Each takes a SparkSession and an input data directory, and returns a DataFrame.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL. The tests check that both
implementations return the same results.
"""
