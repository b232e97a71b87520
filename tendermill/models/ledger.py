"""A transaction ledger that supports incremental upserts by reference key.

Each row holds a staged payment, the `records` and `disputes` counts for its reference, and the versions
of the latest payment and chargeback updates (null for data from the reports). Chargeback records are also
stored in rows without a payment, so they can match a late-arriving one. Everything an update needs is
therefore under its reference key in one table, and neither report has to be joined again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.models.transactions import weight_transactions, with_record_counts
from tendermill.operators.joins import REFERENCE_KEY, lookup_join, drop_null_references
from tendermill.operators.upserts import update_version
from tendermill.sources.reports import MESSAGE_COLUMNS

_METADATA_COLUMNS = ("has_payment", "payment_stamp", "record_stamp")


def from_reports(payments: DataFrame, record_counts: DataFrame) -> DataFrame:
    """Build the initial ledger, preserving whichever staged columns `payments` has.

    Both inputs are scanned more than once, so they should be read directly from files.
    """
    null_version = F.lit(None).cast(
        "struct<delivered_at: timestamp_ntz, update_id: bigint>"
    )
    return (
        with_record_counts(
            payments.withColumn("has_payment", F.lit(True)), record_counts
        )
        .unionByName(
            record_counts.withColumn("has_payment", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumns({"payment_stamp": null_version, "record_stamp": null_version})
    )


def from_updates(
    payment_updates: DataFrame, chargeback_updates: DataFrame
) -> DataFrame:
    """Convert staged updates to ledger rows."""
    payment_rows = payment_updates.withColumns(
        {"has_payment": F.lit(True), "payment_stamp": update_version()}
    )
    chargeback_rows = chargeback_updates.select(
        REFERENCE_KEY,
        F.lit(False).alias("has_payment"),
        update_version().alias("record_stamp"),
        F.lit(1).alias("records"),
        F.col("is_chargeback").cast("int").alias("disputes"),
    )
    return drop_null_references(
        payment_rows.unionByName(chargeback_rows, allowMissingColumns=True)
    ).drop(*MESSAGE_COLUMNS)


def resolve_current_rows(candidate_rows: DataFrame) -> DataFrame:
    """Merge updates with the stored rows for the same references and return the current rows per reference."""
    non_payment_columns = (REFERENCE_KEY, "records", "disputes", *_METADATA_COLUMNS)
    payment_columns = [
        column for column in candidate_rows.columns if column not in non_payment_columns
    ]
    latest_rows = (
        candidate_rows.groupBy(REFERENCE_KEY)
        .agg(
            F.max_by(F.struct(*payment_columns), "payment_stamp").alias("payment"),
            F.bool_or("has_payment").alias("has_payment"),
            F.max("payment_stamp").alias("payment_stamp"),
            F.max(F.struct("record_stamp", "records", "disputes")).alias("record"),
        )
        .select(REFERENCE_KEY, "payment.*", "has_payment", "payment_stamp", "record.*")
    )
    # A payment that was never updated may have multiple report rows. Each gets the latest chargeback record.
    is_from_report = F.col("has_payment") & F.isnull("payment_stamp")
    report_rows = candidate_rows.filter(is_from_report).select(
        REFERENCE_KEY, *payment_columns
    )
    retained_report_rows = lookup_join(
        report_rows,
        latest_rows.filter(is_from_report).drop(*payment_columns),
        [REFERENCE_KEY],
        "inner",
    )
    return latest_rows.filter(~is_from_report).unionByName(retained_report_rows)


def to_weighted_transactions(ledger: DataFrame) -> DataFrame:
    """Convert the ledger's payment rows to weighted transactions."""
    return weight_transactions(ledger.filter("has_payment").drop(*_METADATA_COLUMNS))
