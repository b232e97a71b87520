"""Analytical queries that answer business questions.

Each topic module contains DataFrame transformations that work on both persisted marts and
models computed on demand. `queries` runs each of them against a data directory.
"""
