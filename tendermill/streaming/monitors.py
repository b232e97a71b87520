"""Streaming feed monitors: hourly acceptance, decline alerts and overdue chargeback records.

Each is a stateful aggregation whose updated rows are upserted into a stored table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.analyses.feeds import LATE_THRESHOLD_SECONDS, lag_seconds
from tendermill.functions.measures import percent
from tendermill.models.staging import stage_payments
from tendermill.operators.joins import (
    REFERENCE_KEY,
    distinct_references,
    drop_null_references,
    anti_join_on_reference,
)
from tendermill.sources.reports import MESSAGE_COLUMNS
from tendermill.storage.buckets import KeyedTable
from tendermill.storage.store import WriteTransaction, Store
from tendermill.streaming.runner import deduplicate_messages, run_stream

HOURLY_ACCEPTANCE = "hourly_acceptance"
DECLINE_WINDOWS = "decline_windows"
MISSING_RECORDS = KeyedTable(
    "missing_chargeback_records", [REFERENCE_KEY], order=["outcome"]
)
REPORTED_REFERENCES = KeyedTable("reported_references", [REFERENCE_KEY])
FEED_CLOCK = "feed_clock"


def watch_hourly_acceptance(
    feed: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Aggregate acceptance and revenue by payment hour. Late messages are counted but excluded from other metrics."""
    is_timely = F.col("timely")
    is_accepted, is_declined = (
        is_timely & (F.col("state") == state) for state in ("ACCEPTED", "DECLINED")
    )
    hourly_metrics = (
        _deduplicate_with_event_time(
            feed,
            "state",
            "amount_usd",
            (lag_seconds() <= LATE_THRESHOLD_SECONDS).alias("timely"),
        )
        .groupBy(F.window("transaction_timestamp", "1 hour"))
        .agg(
            F.col("window.start").alias("hour_start"),
            F.count_if(is_timely).alias("timely_messages"),
            F.count_if(~is_timely).alias("late_messages"),
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(is_declined).alias("declined"),
            F.zeroifnull(F.sum(F.when(is_accepted, F.col("amount_usd")))).alias(
                "gross_revenue_usd"
            ),
        )
        .withColumn("acceptance_rate_pct", percent("accepted", "timely_messages"))
        .drop("window")
    )
    return _upsert_aggregates(
        hourly_metrics, store, HOURLY_ACCEPTANCE, ["hour_start"], every
    )


def monitor_declines(
    feed: DataFrame, store: Store, min_messages: int, every: str | None = None
) -> DataFrame:
    """Count declines per country in 24-hour windows sliding every 6 hours, and alert when they are the majority."""
    message_count = F.col("messages")
    declined_count = F.col("declined")
    window_metrics = (
        _deduplicate_with_event_time(feed, "country", "state")
        .groupBy("country", F.window("transaction_timestamp", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("state") == "DECLINED").alias("declined"),
        )
        .select(
            "country",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            message_count,
            declined_count,
            percent(declined_count, message_count).alias("decline_rate_pct"),
            (
                (message_count >= min_messages) & (2 * declined_count > message_count)
            ).alias("is_alert"),
        )
    )
    return _upsert_aggregates(
        window_metrics, store, DECLINE_WINDOWS, ["country", "window_start"], every
    )


def monitor_missing_records(
    chargeback_report: DataFrame,
    feeds: tuple[DataFrame, DataFrame],
    store: Store,
    hours: int,
    every: str | None = None,
) -> DataFrame:
    """Track feed payments with no chargeback record in the report and none received within `hours` of delivery.

    The outcome is `late` once a record arrives, otherwise `overdue` or `waiting`. Deadlines are checked against
    the latest delivery time in either feed, so a replay gives the same result as the live run.
    """
    record_time = F.col("record_delivered_at")
    deadline = F.col("payment_delivered_at") + F.make_dt_interval(hours=F.lit(hours))
    is_missing_or_late = deadline.isNotNull() & (
        record_time.isNull() | (record_time > deadline)
    )

    def apply_batch(txn: WriteTransaction, batch_df: DataFrame) -> None:
        changed_df = txn.hold(batch_df)
        candidates = (
            drop_null_references(changed_df).filter(is_missing_or_late).drop("clock")
        )
        missing_df = anti_join_on_reference(
            candidates, REPORTED_REFERENCES.rows_of(txn, candidates)
        )
        feed_time = _advance_feed_clock(txn, changed_df)
        affected_keys = changed_df.select(REFERENCE_KEY)
        if MISSING_RECORDS.name in txn.tables:
            overdue_df = (
                txn.read(MISSING_RECORDS.name)
                .filter("outcome = 'waiting'")
                .filter(feed_time > deadline)
            )
            overdue_df = txn.hold(
                anti_join_on_reference(overdue_df, changed_df).drop("outcome")
            )
            missing_df = missing_df.unionByName(overdue_df)
            affected_keys = affected_keys.union(overdue_df.select(REFERENCE_KEY))
        outcome = (
            F.when(record_time.isNotNull(), "late")
            .when(feed_time > deadline, "overdue")
            .otherwise("waiting")
        )
        MISSING_RECORDS.upsert(
            txn, missing_df.withColumn("outcome", outcome), affected_keys
        )

    if not store.has_table(REPORTED_REFERENCES.name):
        with store.update() as init_txn:
            REPORTED_REFERENCES.start(init_txn, distinct_references(chargeback_report))
    run_stream(
        "missing-records", _first_delivery_times(*feeds), store, apply_batch, every
    )
    return store.read(MISSING_RECORDS.name)


def _deduplicate_with_event_time(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate payment messages, pruning columns before the shuffle. Downstream windows drop null event times."""
    staged_df = stage_payments(feed, keep=MESSAGE_COLUMNS)
    return deduplicate_messages(
        staged_df.select("update_id", "transaction_timestamp", *columns)
    )


def _upsert_aggregates(
    aggregates: DataFrame,
    store: Store,
    table_name: str,
    key_columns: Sequence[str],
    every: str | None,
) -> DataFrame:
    table = KeyedTable(table_name, key_columns)
    run_stream(
        table_name,
        aggregates,
        store,
        lambda txn, batch_df: table.upsert(txn, txn.hold(batch_df)),
        every,
    )
    return store.read(table_name)


def _first_delivery_times(
    payment_feed: DataFrame, chargeback_feed: DataFrame
) -> DataFrame:
    """Return each reference's first payment and chargeback delivery times, and its latest delivery time as `clock`."""
    delivered_at = F.col("delivered_at")
    is_payment = F.col("is_payment")
    return (
        payment_feed.select(
            REFERENCE_KEY, delivered_at, F.lit(True).alias("is_payment")
        )
        .union(chargeback_feed.select(REFERENCE_KEY, delivered_at, F.lit(False)))
        .groupBy(REFERENCE_KEY)
        .agg(
            F.min(F.when(is_payment, delivered_at)).alias("payment_delivered_at"),
            F.min(F.when(~is_payment, delivered_at)).alias("record_delivered_at"),
            F.max(delivered_at).alias("clock"),
        )
    )


def _advance_feed_clock(txn: WriteTransaction, changed_df: DataFrame) -> Column:
    """Store the latest delivery time seen so far, and return it as a scalar subquery."""
    delivery_times = changed_df.select("clock")
    if FEED_CLOCK in txn.tables:
        delivery_times = delivery_times.union(txn.read(FEED_CLOCK))
    return txn.replace(
        FEED_CLOCK, delivery_times.agg(F.max("clock").alias("clock"))
    ).scalar()
