"""Brute-force reference implementations that compute each query's expected result in memory.

Each function is named after a query, takes `Tables` and produces the expected rows as tuples. They share
no code with the library and are not optimized for performance.
"""
