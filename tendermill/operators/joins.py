"""Many-to-one joins against a lookup table with one row per key.

All lookup joins return the same rows. They differ in their assumptions about the lookup table's size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.operators.sieves import split_by_bloom_filter
from tendermill.storage.scratch import materialize
from tendermill.storage.sizes import (
    fits_broadcast,
    fits_broadcast_counted,
    fits_broadcast_in_memory,
    is_file_scan,
)

# Join key for payments, chargeback records and their updates.
REFERENCE_KEY = "external_ref"

# A key is hot if it accounts for more than 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 100
# Hot key detection: the fraction of rows to sample, and the count a key must exceed in that sample.
_SAMPLE_FRACTION = 0.001
_MIN_SAMPLE_OCCURRENCES = 10
# Number of salt buckets per hot key. The salt is derived from the row's time columns, if it has any.
HOT_KEY_SHARES = 1024
_TIME_COLUMNS = ("date_time", "transaction_timestamp")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join `df` to `lookup`, which has one row per key, letting Spark choose the join strategy.

    `how` is left, inner, semi or anti. If null keys must not match, filter them out of `lookup`.

    Adaptive query execution splits a skewed key of `df` across tasks only if both sides come directly
    from a shuffle, which is not the case when joining on a column that was just grouped by. The null-safe
    comparison is partitioned differently from any grouping, so the split is always possible.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def large_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a salted `lookup_join` for a lookup table that grows with `df`. `df` should be read directly from files.

    Hot keys and all-null keys are salted across many tasks, and their lookup rows are replicated for every salt
    value. Spark picks the join strategy, so it can sort and spill when a partition is large.
    """
    is_null = " AND ".join(f"{key} IS NULL" for key in keys)
    is_hot = F.expr(f"{is_null} OR {hot_key_condition(df, keys) or 'false'}")
    salt_columns = [
        column for column in df.columns if column in _TIME_COLUMNS
    ] or df.columns
    salt = F.when(
        is_hot, F.pmod(F.hash(*salt_columns), F.lit(HOT_KEY_SHARES))
    ).otherwise(0)
    all_salts = F.explode(
        F.when(is_hot, F.sequence(F.lit(0), F.lit(HOT_KEY_SHARES - 1))).otherwise(
            F.lit([0])
        )
    )
    joined = lookup_join(
        df.withColumn("_share", salt),
        lookup.withColumn("_share", all_salts),
        [*keys, "_share"],
        how,
    )
    return joined.drop("_share")


def size_aware_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    few_match: bool = False,
) -> DataFrame:
    """Run `lookup_join` for a lookup table that is probably far smaller than its source, but unbounded.

    Spark estimates a table's size from its source, and would start shuffling `df` before it knows the actual
    size. Unless that estimate is already small, `lookup` is therefore materialized first. It is broadcast if it
    then fits the session's threshold, and joined with `large_lookup` otherwise.

    With `few_match`, `lookup` is broadcast only if it is also small in memory. Otherwise, only a Bloom filter passes
    through the driver, and it prefilters the rows to join. `df` is then scanned twice, so it should be read directly
    from files.
    """
    can_broadcast = fits_broadcast_counted if few_match else fits_broadcast
    if not is_file_scan(lookup) and not can_broadcast(lookup):
        lookup = materialize(lookup, "lookup")
    if can_broadcast(lookup):
        return lookup_join(df, lookup, keys, how)
    if not few_match:
        return large_lookup(df, lookup, keys, how)
    candidates, unmatched = split_by_bloom_filter(df, lookup, keys)
    return _union_unmatched(
        large_lookup(candidates, lookup.hint("merge"), keys, how), unmatched, how
    )


def batch_lookup_join(
    df: DataFrame, batch: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup_join` on materialized inputs, where `batch` matches a small fraction of `df` but grows with it.

    The batch is broadcast only if it is small in memory. Otherwise, only a Bloom filter passes through the driver, and
    only the rows that pass the filter are shuffled.
    """
    if fits_broadcast_in_memory(batch):
        return lookup_join(df, batch, keys, how)
    candidates, unmatched = split_by_bloom_filter(df, batch, keys)
    return _union_unmatched(
        lookup_join(candidates, batch.hint("merge"), keys, how), unmatched, how
    )


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL condition matching the hot keys (fewer than `MAX_HOT_KEYS`), or None if none are detected.

    It only routes rows between two exact joins, so missing a hot key affects performance but not correctness.
    """
    if fits_broadcast(df):
        return None
    key_hash = f"xxhash64({', '.join(keys)})"
    sampled_keys = (
        df.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{key_hash} AS key")
    )
    key_counts = dict(
        sampled_keys.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    sample_size = key_counts.pop(None, 0)
    hot_keys = [
        str(key)
        for key, count in key_counts.items()
        if count > max(sample_size / MAX_HOT_KEYS, _MIN_SAMPLE_OCCURRENCES)
    ]
    return f"({key_hash} IN ({', '.join(hot_keys)}))" if hot_keys else None


def drop_null_references(df: DataFrame) -> DataFrame:
    """Drop rows with a null reference."""
    return df.filter(F.isnotnull(REFERENCE_KEY))


def distinct_references(df: DataFrame) -> DataFrame:
    """Return the distinct non-null references as a lookup table for `lookup_join`."""
    return drop_null_references(df).select(REFERENCE_KEY).distinct()


def semi_join_on_reference(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose reference exists in `other`. Null references never match."""
    return lookup_join(df, distinct_references(other), [REFERENCE_KEY], "semi")


def anti_join_on_reference(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose reference does not exist in `other`, including rows with a null reference."""
    return lookup_join(df, distinct_references(other), [REFERENCE_KEY], "anti")


def _union_unmatched(joined: DataFrame, unmatched: DataFrame, how: str) -> DataFrame:
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )
