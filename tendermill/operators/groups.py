"""Aggregation helpers for grouped reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_dated_rows(
    df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate staged rows with a non-null date. At least one of `keys` must be null whenever the date is null.

    Null-date groups are dropped after aggregating. Spark would push a filter on the date itself down below
    the staging projection, and so parse every timestamp twice.
    """
    dated_count = F.count("transaction_timestamp").alias("_dated_rows")
    return (
        df.groupBy(*keys)
        .agg(*aggregates, dated_count)
        .filter("_dated_rows > 0")
        .drop("_dated_rows")
    )


def with_empty_groups(
    df: DataFrame, key: str, values: Sequence[str | int]
) -> DataFrame:
    """Add a null-filled placeholder row for each of `values`, so that grouping by `key` includes empty groups."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(key)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column name. Null sums default to 0."""
    return [F.zeroifnull(F.sum(column)).alias(column) for column in columns]
