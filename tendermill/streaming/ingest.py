"""Streaming ingestion into row-level tables: raw rows from files, staged messages and transactions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.models import ledger
from tendermill.models.staging import stage_chargebacks, stage_payments
from tendermill.models.transactions import count_chargeback_records
from tendermill.operators.groups import sum_columns
from tendermill.operators.joins import REFERENCE_KEY
from tendermill.operators.repeats import COPIES_PER_BLOCK, repeat_rows
from tendermill.plans import raw
from tendermill.plans.batches import Feeds
from tendermill.plans.warehouse import Warehouse
from tendermill.quality.rules import payment_violation_flags
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK, MESSAGE_COLUMNS, REPORTS
from tendermill.storage.buckets import KeyedTable
from tendermill.storage.store import WriteTransaction, Store
from tendermill.streaming.runner import deduplicate_messages, run_stream

FILE_LEDGER = "file_ledger"
# Unsorted: the ledger is never range-scanned, and sorting its wide rows needs many times their file size per task.
TRANSACTION_LEDGER = KeyedTable("transaction_ledger", [REFERENCE_KEY], is_sorted=False)
STAGED_MESSAGES = "staged_payment_messages"
INVALID_MESSAGES = "unusable_payment_messages"


def load_files(
    lines: DataFrame, folder: str, store: Store, every: str | None = None
) -> DataFrame:
    """Append acceptance files to the raw table as they land in `folder`, and return per-file load statistics."""

    def apply_batch(txn: WriteTransaction, batch_df: DataFrame) -> None:
        written_df = raw.append_lines(txn, ACCEPTANCE, batch_df, folder)
        file_stats = written_df.groupBy("file_name").agg(
            F.count_if(F.isnull("rejected_line")).alias("loaded_rows"),
            F.count("rejected_line").alias("rejected_rows"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        txn.append(FILE_LEDGER, file_stats)

    run_stream("report-files", lines, store, apply_batch, every)
    # Re-aggregate because the part files of one export may have arrived in different batches.
    date_range = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    return (
        store.read(FILE_LEDGER)
        .groupBy("file_name")
        .agg(*sum_columns("loaded_rows", "rejected_rows"), *date_range)
    )


def stage_messages(
    feed: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Deduplicate and stage payment messages, quarantining invalid ones with their raw `message` and `reasons`."""
    messages = deduplicate_messages(feed).withColumn(
        "message", F.struct(*ACCEPTANCE.columns)
    )
    staged_df = stage_payments(messages, keep=("message", *MESSAGE_COLUMNS))
    reasons = F.concat_ws(
        ", ",
        *(
            F.when(is_violated, reason)
            for reason, is_violated in payment_violation_flags().items()
        ),
    )
    is_invalid = F.col("reasons") != ""
    validated_df = staged_df.withColumn("reasons", reasons).withColumn(
        "message", F.when(is_invalid, F.col("message"))
    )
    columns_by_table = {
        STAGED_MESSAGES: staged_df.drop("message").columns,
        INVALID_MESSAGES: [*MESSAGE_COLUMNS, "reasons", "message"],
    }

    def apply_batch(txn: WriteTransaction, batch_df: DataFrame) -> None:
        txn.append_split(
            batch_df,
            F.when(is_invalid, INVALID_MESSAGES).otherwise(STAGED_MESSAGES),
            columns_by_table,
        )

    run_stream("stage-payments", validated_df, store, apply_batch, every)
    return store.read(STAGED_MESSAGES)


def maintain_marts(
    warehouse: Warehouse, feeds: tuple[DataFrame, DataFrame], every: str | None = None
) -> None:
    """Merge both feeds into a warehouse's raw tables, and refresh its marts after each batch."""
    # Reloaded reports contain none of the feed updates, so each load starts a new stream with its own checkpoint.
    stream_name = f"feeds-since-load-{raw.last_load_version(warehouse.raw.snapshot())}"
    run_stream(
        stream_name,
        _union_feeds(feeds),
        warehouse.raw,
        _per_feed_batch_handler(raw.merge),
        every,
        warehouse.refresh_marts,
    )


def maintain_transactions(
    staged_reports: tuple[DataFrame, DataFrame],
    feeds: tuple[DataFrame, DataFrame],
    store: Store,
    every: str | None = None,
) -> DataFrame:
    """Seed the ledger from the staged reports, upsert both feeds into it, and return one row per transaction.

    Updates without a reference are quarantined.
    """

    def apply_updates(txn: WriteTransaction, updates: Feeds) -> None:
        for report, messages in updates.items():
            raw.quarantine_unreferenced(txn, report, messages)
        new_payments = stage_payments(updates[ACCEPTANCE], keep=MESSAGE_COLUMNS)
        incoming_df = txn.hold(
            ledger.from_updates(
                new_payments, stage_chargebacks(updates[CHARGEBACK], MESSAGE_COLUMNS)
            )
        )
        candidates = txn.hold(TRANSACTION_LEDGER.rows_of(txn, incoming_df)).unionByName(
            incoming_df
        )
        TRANSACTION_LEDGER.upsert(
            txn, ledger.resolve_current_rows(candidates), incoming_df
        )

    payments, chargebacks = staged_reports
    if not store.has_table(TRANSACTION_LEDGER.name):
        with store.update() as init_txn:
            initial_ledger = ledger.from_reports(
                payments, init_txn.hold(count_chargeback_records(chargebacks))
            )
            TRANSACTION_LEDGER.start(init_txn, initial_ledger, sized_like=payments)
    run_stream(
        "transactions",
        _union_feeds(feeds),
        store,
        _per_feed_batch_handler(apply_updates),
        every,
    )
    return read_stored_transactions(store)


def read_stored_transactions(store: Store) -> DataFrame:
    """Read the current transactions from a store written by `maintain_transactions`."""
    ledger_df = store.read(TRANSACTION_LEDGER.name)
    skewed_df = ledger_df.filter(F.col("records") > COPIES_PER_BLOCK)
    return repeat_rows(
        ledger.to_weighted_transactions(ledger_df),
        heavy=ledger.to_weighted_transactions(skewed_df),
    ).drop("copy")


def _union_feeds(feeds: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Union the payment and chargeback feeds, tagging each message with its source in a `feed` column."""
    payments, chargebacks = (
        feed.withColumn("feed", F.lit(report.feed))
        for report, feed in zip(REPORTS, feeds)
    )
    return payments.unionByName(chargebacks, allowMissingColumns=True)


def _per_feed_batch_handler(
    apply_updates: Callable[[WriteTransaction, Feeds], None],
) -> Callable[[WriteTransaction, DataFrame], None]:
    """Return a handler that splits a `_union_feeds` micro-batch by report and passes the result to `apply_updates`."""

    def apply_batch(txn: WriteTransaction, batch_df: DataFrame) -> None:
        updates_by_report = {
            report: batch_df.filter(F.col("feed") == report.feed) for report in REPORTS
        }
        apply_updates(
            txn,
            {
                report: df.select(*MESSAGE_COLUMNS, *report.columns)
                for report, df in updates_by_report.items()
            },
        )

    return apply_batch
