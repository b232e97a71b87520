"""Reproducible stratified sampling of payments for audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.operators.joins import (
    REFERENCE_KEY,
    lookup_join,
    size_aware_lookup_join,
)
from tendermill.operators.ordered import rows_at_positions
from tendermill.operators.repeats import repeat_rows
from tendermill.storage.scratch import materialize

_STRATUM_KEYS = ("country", "state")
_DETAIL_COLUMNS = (
    REFERENCE_KEY,
    "transaction_timestamp",
    "currency",
    "cvv_provided",
    "amount_usd",
)
_CONTENT_COLUMNS = (*_STRATUM_KEYS, *_DETAIL_COLUMNS)

# Oversampling margin of the hash cutoff, in standard deviations above a stratum's target sample size.
MARGIN = 6.0
# Nearly every distinct row occurs at most this many times.
_USUAL_COPIES = 4
# Hashes are uniform, so equal-width hash ranges split any stratum into evenly sized blocks.
_NUM_BLOCKS = 4096


def stratified_sample(
    payments: DataFrame, seed: int, one_in: int, min_rows: int
) -> DataFrame:
    """Sample exactly 1 in `one_in` rows per country and state, rounded up, and at least `min_rows` if available.

    Each row is hashed with the seed, and the rows with the lowest hashes are selected. Duplicates are numbered
    first so that each is sampled independently. The result does not depend on input order or partitioning.
    Only rows that could have a low hash are shuffled. If too few pass the cutoff, it retries with a wider margin.
    """
    stratum_size = F.col("stratum_rows")
    sample_size = F.least(
        stratum_size, F.greatest(F.ceil(stratum_size / one_in), F.lit(min_rows))
    )
    strata = materialize(
        payments.groupBy(*_STRATUM_KEYS).agg(F.count("*").alias("stratum_rows")),
        "strata",
    )
    hot_keys = (
        payments.groupBy(REFERENCE_KEY)
        .agg((F.count("*") > _USUAL_COPIES).alias("is_crowded"))
        .filter("is_crowded")
    )
    enriched = lookup_join(
        size_aware_lookup_join(
            payments.select(*_CONTENT_COLUMNS), hot_keys, [REFERENCE_KEY]
        ),
        strata,
        _STRATUM_KEYS,
    )

    margin = MARGIN
    while True:
        candidates = _filter_by_hash_cutoff(
            (sample_size + margin * (F.sqrt(sample_size) + margin)) / stratum_size,
            enriched,
            seed,
        )
        if (
            lookup_join(
                strata, candidates.groupBy(*_STRATUM_KEYS).count(), _STRATUM_KEYS
            )
            .filter(F.zeroifnull("count") < sample_size)
            .isEmpty()
        ):
            break
        margin *= 4
    ranked = rows_at_positions(
        candidates, _STRATUM_KEYS, ["ticket", *_DETAIL_COLUMNS], wanted=F.lit(True)
    )
    sampled = ranked.filter(F.col("first_position") <= sample_size)
    return sampled.select(
        *_STRATUM_KEYS,
        stratum_size,
        (stratum_size / sample_size).alias("weight"),
        *_DETAIL_COLUMNS
    )


def _filter_by_hash_cutoff(cutoff: Column, df: DataFrame, seed: int) -> DataFrame:
    """Keep rows whose hash (`ticket`, scaled to [0, 1)) is below their stratum's cutoff, and assign blocks by hash."""

    def hash_row(copy_number: Column) -> Column:
        return (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), *_CONTENT_COLUMNS, copy_number.cast("long")), 11
            )
            / 2.0**53
        )

    lowest_hash = F.least(
        *(hash_row(F.lit(copy_number)) for copy_number in range(1, _USUAL_COPIES + 1))
    )
    candidates = df.filter(F.col("is_crowded") | (lowest_hash < cutoff)).groupBy(
        *_CONTENT_COLUMNS, "stratum_rows"
    )
    deduplicated = materialize(
        candidates.agg(F.count("*").alias("copies")), "candidates"
    )
    below_cutoff = (
        repeat_rows(deduplicated)
        .withColumn("ticket", hash_row(F.col("copy")))
        .filter(F.col("ticket") < cutoff)
    )
    return below_cutoff.withColumns(
        {"block": F.floor(F.col("ticket") / cutoff * _NUM_BLOCKS), "copies": F.lit(1)}
    )
