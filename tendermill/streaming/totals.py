"""Streams that maintain running totals per market, retracting earlier rows on corrections and reversals.

Each batch subtracts the rows it replaces and adds the new ones, so aggregation cost is proportional to
the batch size. USD amounts are summed as decimals so that a retraction exactly cancels the original addition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.models.marts import MARKET_KEYS
from tendermill.models.staging import stage_chargebacks, stage_payments
from tendermill.operators.groups import sum_columns
from tendermill.operators.joins import REFERENCE_KEY, lookup_join, drop_null_references
from tendermill.operators.upserts import (
    latest_updates,
    filter_newer_updates,
    with_null_update_metadata,
)
from tendermill.sources.reports import MESSAGE_COLUMNS
from tendermill.storage.buckets import KeyedTable
from tendermill.storage.store import WriteTransaction, Store
from tendermill.streaming.runner import run_stream

CURRENT_PAYMENTS = KeyedTable("standing_payments", [REFERENCE_KEY])
DECLINED_TOTALS = "declined_totals"
ACCEPTED_PAYMENTS = KeyedTable("accepted_payments", [REFERENCE_KEY])
CURRENT_CHARGEBACK_FLAGS = KeyedTable("standing_chargeback_flags", [REFERENCE_KEY])
CHARGEBACK_LOSSES = "chargeback_losses"


def maintain_declined_amounts(
    payments: DataFrame,
    feed: DataFrame,
    store: Store,
    threshold: float,
    every: str | None = None,
) -> DataFrame:
    """Maintain payment counts and declined amounts per market from the staged report and the payment feed."""
    is_declined = F.col("state").eqNullSafe("DECLINED")
    declined_usd = F.when(is_declined, F.col("amount_usd"))
    columns = (
        REFERENCE_KEY,
        *MARKET_KEYS,
        is_declined.alias("is_declined"),
        declined_usd.alias("usd"),
    )
    total_usd = F.col("exact_usd").cast("double")
    output_columns = {
        "declined_amount_usd": total_usd,
        "is_over_threshold": total_usd > threshold,
    }

    def update_totals(txn: WriteTransaction, signed_df: DataFrame) -> None:
        deltas = signed_df.select(
            *MARKET_KEYS,
            F.col("sign").alias("payments"),
            F.when(F.col("is_declined"), F.col("sign")).alias("declined_payments"),
            _signed_decimal_amount("usd"),
        )
        totals = _add_to_stored_totals(txn, DECLINED_TOTALS, deltas).filter(
            "payments > 0"
        )
        txn.replace(DECLINED_TOTALS, totals.withColumns(output_columns))

    def apply_batch(txn: WriteTransaction, batch_df: DataFrame) -> None:
        update_totals(txn, _upsert_with_deltas(txn, CURRENT_PAYMENTS, batch_df))

    if not store.has_table(CURRENT_PAYMENTS.name):
        with store.update() as init_txn:
            update_totals(
                init_txn,
                _with_sign(
                    CURRENT_PAYMENTS.start(
                        init_txn, with_null_update_metadata(payments.select(*columns))
                    ),
                    1,
                ),
            )
    updates = stage_payments(feed, keep=MESSAGE_COLUMNS).select(
        *columns, *MESSAGE_COLUMNS
    )
    run_stream("declined", updates, store, apply_batch, every)
    # Recompute the flag because the threshold may have changed since the last batch was stored.
    return store.read(DECLINED_TOTALS).withColumns(output_columns).drop("exact_usd")


def maintain_chargeback_losses(
    payments: DataFrame, feed: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Maintain the per-market count and USD amount of accepted payments currently disputed in the chargeback feed."""

    def apply_batch(txn: WriteTransaction, batch_df: DataFrame) -> None:
        # The sign is 1 when a dispute is opened and -1 when it is reversed.
        disputes = _upsert_with_deltas(txn, CURRENT_CHARGEBACK_FLAGS, batch_df).filter(
            "is_chargeback"
        )
        net_changes = txn.hold(
            disputes.groupBy(REFERENCE_KEY)
            .agg(*sum_columns("sign"))
            .filter("sign != 0")
        )
        deltas = lookup_join(
            ACCEPTED_PAYMENTS.rows_of(txn, net_changes), net_changes, [REFERENCE_KEY]
        ).select(
            *MARKET_KEYS,
            F.col("sign").alias("disputed_payments"),
            _signed_decimal_amount("amount_usd"),
        )
        totals = _add_to_stored_totals(txn, CHARGEBACK_LOSSES, deltas).filter(
            "disputed_payments > 0"
        )
        txn.replace(
            CHARGEBACK_LOSSES,
            totals.withColumn("lost_revenue_usd", F.col("exact_usd").cast("double")),
        )

    if not store.has_table(ACCEPTED_PAYMENTS.name):
        with store.update() as init_txn:
            accepted_df = drop_null_references(payments).filter("state = 'ACCEPTED'")
            ACCEPTED_PAYMENTS.start(
                init_txn, accepted_df.select(REFERENCE_KEY, *MARKET_KEYS, "amount_usd")
            )
    chargeback_flags = stage_chargebacks(feed, keep=MESSAGE_COLUMNS).select(
        REFERENCE_KEY, "is_chargeback", *MESSAGE_COLUMNS
    )
    run_stream("losses", chargeback_flags, store, apply_batch, every)
    return store.read(CHARGEBACK_LOSSES).drop("exact_usd")


def _upsert_with_deltas(
    txn: WriteTransaction, table: KeyedTable, updates: DataFrame
) -> DataFrame:
    """Upsert updates into a table, and return the new rows with `sign` 1 and the replaced rows with `sign` -1."""
    incoming_df = txn.hold(latest_updates(updates))
    replaced_df = incoming_df.limit(0)
    if table.name in txn.tables:
        existing_df = txn.hold(table.rows_of(txn, incoming_df))
        incoming_df = txn.hold(filter_newer_updates(existing_df, incoming_df))
        replaced_df = lookup_join(
            existing_df, incoming_df.select(REFERENCE_KEY), [REFERENCE_KEY], "semi"
        )
    table.upsert(txn, incoming_df)
    return _with_sign(incoming_df, 1).unionByName(_with_sign(replaced_df, -1))


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("sign", F.lit(sign))


def _signed_decimal_amount(amount_column: str) -> Column:
    return (
        (F.col(amount_column) * F.col("sign"))
        .cast("decimal(38, 14)")
        .alias("exact_usd")
    )


def _add_to_stored_totals(
    txn: WriteTransaction, table_name: str, deltas: DataFrame
) -> DataFrame:
    """Return the per-market sum of the signed `deltas` and any totals already stored in the table."""
    if table_name in txn.tables:
        deltas = deltas.unionByName(txn.read(table_name).select(*deltas.columns))
    return deltas.groupBy(*MARKET_KEYS).agg(
        *sum_columns(*deltas.drop(*MARKET_KEYS).columns)
    )
