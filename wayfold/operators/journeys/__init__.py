"""Operators that analyse each vehicle's movements over time.

The input rows are legs, each with vehicle key columns, stations `src` and `dst`, and an integer
start time `at`. Rows with a null in any of these columns are ignored.
"""
