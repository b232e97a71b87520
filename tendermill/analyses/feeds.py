"""Delivery lag and chargeback flag history for the update feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions import dates
from tendermill.functions.measures import count_where, row_count
from tendermill.operators.joins import (
    REFERENCE_KEY,
    lookup_join,
    drop_null_references,
    semi_join_on_reference,
    anti_join_on_reference,
)
from tendermill.operators.ordered import (
    order_statistics,
    percentile_position,
    build_version_history,
)
from tendermill.storage.scratch import materialize

# A message is late if it is delivered more than this long after its payment.
LATE_THRESHOLD_SECONDS = 24 * 3600


def lag_seconds() -> Column:
    """Return the seconds between a staged message's transaction and delivery timestamps."""
    return dates.seconds_between("transaction_timestamp", "delivered_at")


def summarize_delivery_lag(payment_updates: DataFrame) -> DataFrame:
    """Compute message, redelivery and late counts, plus the exact median and p95 lag, per delivery date."""
    lag_counts = (
        payment_updates.withColumns(
            {"delivery_date": F.col("delivered_at").cast("date"), "lag": lag_seconds()}
        )
        .groupBy("delivery_date", "lag")
        .agg(
            F.count_distinct("update_id").alias("copies"),
            F.count("*").alias("deliveries"),
        )
    )
    aggs = [
        row_count().alias("messages"),
        (F.sum("deliveries") - row_count()).alias("redeliveries"),
        count_where(F.isnull("lag")).alias("without_time"),
        count_where(F.col("lag") > LATE_THRESHOLD_SECONDS).alias("late_messages"),
        F.max("lag").alias("max_lag_seconds"),
    ]
    positions = {
        "median_lag_seconds": percentile_position(50),
        "p95_lag_seconds": percentile_position(95),
    }
    return order_statistics(
        lag_counts, ["delivery_date"], "lag", positions, aggs
    ).select(
        "delivery_date",
        "messages",
        "redeliveries",
        "without_time",
        "late_messages",
        *positions,
        "max_lag_seconds"
    )


def compute_dispute_delays(
    payments: DataFrame,
    chargebacks: DataFrame,
    payment_updates: DataFrame,
    chargeback_updates: DataFrame,
) -> DataFrame:
    """Summarize days from payment to first dispute in the feed by payment month, excluding disputes in the report."""
    first_disputes = (
        drop_null_references(chargeback_updates)
        .filter("is_chargeback")
        .groupBy(REFERENCE_KEY)
        .agg(F.min("delivered_at").cast("date").alias("disputed_on"))
    )
    new_disputes = materialize(
        anti_join_on_reference(first_disputes, chargebacks.filter("is_chargeback")),
        "disputes",
    )
    payment_dates = payments.select(REFERENCE_KEY, "transaction_date").union(
        payment_updates.select(REFERENCE_KEY, "transaction_date")
    )
    first_payments = (
        semi_join_on_reference(payment_dates, new_disputes)
        .groupBy(REFERENCE_KEY)
        .agg(F.min("transaction_date").alias("paid_on"))
    )
    # The exact median stores one counter per distinct delay, so its memory use is bounded by the date range.
    return (
        lookup_join(
            first_payments.filter("paid_on IS NOT NULL"),
            new_disputes,
            [REFERENCE_KEY],
            "inner",
        )
        .withColumn("delay", F.datediff("disputed_on", "paid_on").cast("bigint"))
        .groupBy(dates.month_start("paid_on").alias("payment_month"))
        .agg(
            F.count("*").alias("disputes"),
            F.avg("delay").alias("avg_delay_days"),
            F.median("delay").alias("median_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def build_flag_history(
    chargebacks: DataFrame, chargeback_updates: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 history of each reference's chargeback flag. The report's version has a null start time."""
    initial_flags = (
        drop_null_references(chargebacks)
        .groupBy(REFERENCE_KEY)
        .agg(F.bool_or("is_chargeback").alias("is_chargeback"))
    )
    flag_events = (
        drop_null_references(chargeback_updates)
        .groupBy(REFERENCE_KEY, "delivered_at")
        .agg(F.max_by("is_chargeback", "update_id").alias("is_chargeback"))
        .unionByName(
            semi_join_on_reference(initial_flags, chargeback_updates),
            allowMissingColumns=True,
        )
    )
    # Most references are never updated, so they can skip the sort.
    never_updated = anti_join_on_reference(
        initial_flags, chargeback_updates
    ).withColumn("version", F.lit(1))
    return (
        build_version_history(
            flag_events, REFERENCE_KEY, "delivered_at", "is_chargeback"
        )
        .unionByName(never_updated, allowMissingColumns=True)
        .withColumn("is_current", F.isnull("valid_to"))
    )
