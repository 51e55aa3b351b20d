"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

A module `x_sql` implements the queries of module `x` in DuckDB SQL, as a simple, independent
reference that the tests compare results against.
"""
