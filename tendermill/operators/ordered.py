"""Ranking, exact quantiles, forward fill and version history for groups too large for one task.

A window over a whole group would sort it in a single task. These operators range-partition the rows into
blocks, reduce each block to one summary row, run the window over those summaries, and then process each
block independently.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.operators.joins import lookup_join, size_aware_lookup_join
from tendermill.storage.scratch import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` into roughly equal blocks and add column `block`, which increases with `order_by`.

    Range boundaries come from sampling, so the result is materialized to give all readers the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id()),
        "blocks",
    )


def rows_at_positions(
    partitioned: DataFrame, keys: Sequence[str], order_by: Sequence[str], wanted: Column
) -> DataFrame:
    """Return the rows at selected 1-based positions in each group, with the group size in column `n`.

    Each row occupies `copies` positions, and `block` must increase with `order_by`. The predicate `wanted` tests
    whether the range from `first_position` to `last_position` contains a target position. It is applied
    to whole blocks first, so only matching blocks are sorted.
    """
    group_window = Window.partitionBy(*keys).orderBy("block")
    matching_blocks = (
        partitioned.groupBy(*keys, "block")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "n": F.sum("size").over(group_window.rowsBetween(*_UNBOUNDED_FRAME)),
                "last_position": F.sum("size").over(
                    group_window.rowsBetween(*_CUMULATIVE_FRAME)
                ),
            }
        )
        .withColumn("first_position", F.col("last_position") - F.col("size") + 1)
        .filter(wanted)
        .select(
            *keys, "block", "n", (F.col("first_position") - 1).alias("before_block")
        )
    )
    block_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        size_aware_lookup_join(partitioned, matching_blocks, [*keys, "block"], "inner")
        .withColumn(
            "last_position", F.col("before_block") + F.sum("copies").over(block_window)
        )
        .withColumn("first_position", F.col("last_position") - F.col("copies") + 1)
        .filter(wanted)
        .drop("before_block")
    )


def order_statistics(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Column],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return the exact values at `positions` among each group's `n` non-null values in ascending order.

    `counts` has one row per group and value, with the value's frequency in `copies`. Any additional
    `aggregates` are evaluated over those rows without recomputing `counts`.
    """
    partitioned = assign_range_blocks(counts, [*keys, value_col])
    bounds = F.col("first_position"), F.col("last_position")
    conditions = {
        name: position.between(*bounds) for name, position in positions.items()
    }
    statistics = (
        rows_at_positions(
            partitioned.filter(F.isnotnull(value_col)),
            keys,
            [value_col],
            reduce(or_, conditions.values()),
        )
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(condition, F.col(value_col))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return (
        lookup_join(partitioned.groupBy(*keys).agg(*aggregates), statistics, keys)
        if aggregates
        else statistics
    )


def percentile_position(percent: int) -> Column:
    """Return the nearest-rank position, ceil(n * percent / 100), for use with `order_statistics`."""
    return F.call_function("div", F.col("n") * percent + 99, F.lit(100))


def exact_medians(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's exact `median`, the mean of its two middle values. See `order_statistics` for the inputs."""
    lower = percentile_position(50)
    middle_values = order_statistics(
        counts,
        keys,
        value_col,
        {"lower": lower, "upper": F.col("n") + 1 - lower},
        aggregates,
    )
    return middle_values.withColumn(
        "median", F.col("lower") / 2 + F.col("upper") / 2
    ).drop("lower", "upper")


def forward_fill(df: DataFrame, time_col: str, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in `columns` with the last preceding non-null value. `time_col` must be unique and non-null."""
    partitioned = assign_range_blocks(df, [time_col])
    last_values = [
        F.max_by(column, F.when(F.isnotnull(column), F.col(time_col))).alias(column)
        for column in columns
    ]
    # An unpartitioned window is safe here because there is only one row per block.
    preceding_blocks_window = Window.orderBy("block").rowsBetween(*_PRECEDING_FRAME)
    seed_rows = (
        partitioned.groupBy("block")
        .agg(*last_values)
        .withColumns(
            {
                column: F.last(column, ignorenulls=True).over(preceding_blocks_window)
                for column in columns
            }
        )
    )
    block_window = (
        Window.partitionBy("block")
        .orderBy(F.asc_nulls_first(time_col))
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                column: F.last(column, ignorenulls=True).over(block_window)
                for column in columns
            }
        )
        .filter(F.isnotnull(time_col))
        .drop("block")
    )


def build_version_history(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history by collapsing each key's consecutive equal values into versions numbered from 1.

    `time_col` must be unique per key (null sorts first), and `value_col` must be non-null. Returns the key,
    `version`, the value, `valid_from` and `valid_to`, which is null for the latest version.
    """
    block_window = Window.partitionBy(key, "block").orderBy(time_col)
    runs = (
        assign_range_blocks(observations, [key, time_col])
        .withColumn(
            "unchanged", F.equal_null(F.lag(value_col).over(block_window), value_col)
        )
        .filter("NOT unchanged")
        .withColumns(
            {
                "run": F.row_number().over(block_window),
                "next_run_from": F.lead(time_col).over(block_window),
                "runs": F.count("*").over(block_window.rowsBetween(*_UNBOUNDED_FRAME)),
                "closing_value": F.last(value_col).over(
                    block_window.rowsBetween(*_UNBOUNDED_FRAME)
                ),
            }
        )
    )

    # A block's first run does not start a new version if it continues the previous block's last run.
    group_window = Window.partitionBy(key).orderBy("block")
    following_blocks_window = (
        Window.partitionBy(key).orderBy(F.desc("block")).rowsBetween(*_PRECEDING_FRAME)
    )
    continued_runs = F.col("continued_runs")
    first_version_from = F.when(continued_runs == 1, F.col("next_run_from")).otherwise(
        F.col(time_col)
    )
    block_summaries = (
        runs.filter("run = 1")
        .withColumn(
            "continued_runs",
            F.equal_null(F.lag("closing_value").over(group_window), value_col).cast(
                "int"
            ),
        )
        .select(
            key,
            "block",
            continued_runs,
            F.sum(F.col("runs") - continued_runs)
            .over(group_window.rowsBetween(*_PRECEDING_FRAME))
            .alias("earlier_versions"),
            F.min(first_version_from)
            .over(following_blocks_window)
            .alias("later_version_from"),
        )
    )
    return (
        lookup_join(runs, block_summaries, [key, "block"], "inner")
        .filter(F.col("run") > continued_runs)
        .select(
            key,
            (F.zeroifnull("earlier_versions") + F.col("run") - continued_runs).alias(
                "version"
            ),
            value_col,
            F.col(time_col).alias("valid_from"),
            F.coalesce("next_run_from", "later_version_from").alias("valid_to"),
        )
    )
