"""Reusable expressions that use only Spark's built-in functions.

`dates` and `measures` build Columns. `readings` and `rates` build SQL strings, because the staging models
that use them are also published as catalog views.
"""
