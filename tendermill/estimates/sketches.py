"""Approximate percentiles and distinct counts using fixed-size sketches, merged map-side before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions import dates
from tendermill.models.staging import STATES
from tendermill.operators.groups import sum_columns, with_empty_groups

PERCENTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
# A percentile's rank error is at most 1 / PERCENTILE_ACCURACY of the group size.
PERCENTILE_ACCURACY = 5_000
# Sketches of 2 ** 14 entries are exact up to that cardinality, with 0.8% standard error above it.
SKETCH_LG_NOM_ENTRIES = 14


def estimate_amount_percentiles(payments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 USD amounts of each country's accepted and declined payments."""
    percentiles = F.percentile_approx(
        "amount_usd", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        payments.filter(F.col("state").isin(*STATES))
        .groupBy("country", "state")
        .agg(
            F.count("amount_usd").alias("payments"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
        .filter("payments > 0")
    )


def estimate_distinct_counts(payments: DataFrame) -> DataFrame:
    """Estimate distinct payments and invoices per month, and overall by merging the monthly sketches.

    A theta sketch retains the smallest hashes it has seen, so duplicates and row order do not affect it.
    """
    monthly_sketches = payments.groupBy(
        dates.month_start("transaction_date").alias("month")
    ).agg(
        F.count("*").alias("payment_rows"),
        _build_sketch("external_ref").alias("payments"),
        _build_sketch("ref").alias("invoices"),
    )
    sketches_by_level = monthly_sketches.withColumn(
        "level", F.explode(F.lit(["month", "total"]))
    )
    return (
        with_empty_groups(sketches_by_level, "level", ["total"])
        .groupBy(
            "level",
            F.when(F.col("level") == "month", F.col("month")).alias("month_start"),
        )
        .agg(
            *sum_columns("payment_rows"),
            _estimate_cardinality("payments").alias("approx_payments"),
            _estimate_cardinality("invoices").alias("approx_invoices"),
        )
    )


def _build_sketch(column: str) -> Column:
    # Hash the value first because the sketch ignores empty strings.
    return F.theta_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_LG_NOM_ENTRIES
    )


def _estimate_cardinality(sketch_column: str) -> Column:
    return F.theta_sketch_estimate(
        F.theta_union_agg(sketch_column, SKETCH_LG_NOM_ENTRIES)
    )
