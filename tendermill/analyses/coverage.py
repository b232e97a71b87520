"""Chargeback data coverage: list, count and break down payments that have no chargeback record."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions import dates
from tendermill.functions.measures import count_where, percent, row_count, total
from tendermill.models.staging import stage_payments
from tendermill.operators.groups import aggregate_dated_rows, sum_columns
from tendermill.operators.joins import REFERENCE_KEY, distinct_references, large_lookup
from tendermill.quality.references import count_rows_per_reference

# Status notes for payments without a chargeback record, keyed by payment state.
STATUS_NOTES = {
    "ACCEPTED": "Accepted - Missing Chargeback Data",
    "DECLINED": "Declined - Missing Chargeback Data",
}
OTHER_STATUS_NOTE = "Unknown State"


def find_missing_chargeback_records(
    acceptance_report: DataFrame, chargeback_report: DataFrame
) -> DataFrame:
    """Return payments with no chargeback record, by date and amount descending. Only unmatched rows are staged."""
    notes = (
        F.when(F.col("state") == state, note) for state, note in STATUS_NOTES.items()
    )
    chargeback_refs = distinct_references(chargeback_report)
    # A sort reads its input twice, first for sampling. Adding a shuffle before it avoids recomputing the join.
    unmatched = large_lookup(
        acceptance_report, chargeback_refs, [REFERENCE_KEY], "anti"
    ).hint("rebalance")
    staged_unmatched = stage_payments(unmatched).select(
        REFERENCE_KEY,
        "transaction_timestamp",
        "transaction_date",
        "country",
        "currency",
        "state",
        "amount_usd",
        F.lit(True).alias("is_missing_chargeback_data"),
        F.coalesce(*notes, F.lit(OTHER_STATUS_NOTE)).alias("transaction_status_note"),
    )
    return staged_unmatched.orderBy(
        F.desc_nulls_last("transaction_date"), F.desc_nulls_last("amount_usd")
    )


def compute_missing_share(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Return one row with the total transaction count and the count and percentage missing a chargeback record."""
    is_missing = F.isnull(REFERENCE_KEY) | (F.col("chargeback_rows") == 0)
    rows_per_payment = F.when(is_missing, 1).otherwise(F.col("chargeback_rows"))
    return (
        count_rows_per_reference(payments, chargebacks)
        .withColumn("copies", F.col("acceptance_rows") * rows_per_payment)
        .agg(
            F.zeroifnull(row_count()).alias("total_transactions"),
            F.zeroifnull(count_where(is_missing)).alias("missing_transactions"),
        )
        .withColumn(
            "missing_pct", percent("missing_transactions", "total_transactions")
        )
    )


def summarize_coverage_gaps(weighted_with_coverage: DataFrame) -> DataFrame:
    """Compute the missing-record percentage and unverified revenue by state, gateway, country and month."""
    metrics = ["transactions", "missing_transactions", "unverified_revenue_usd"]
    dimensions = ["state", "source", "country", "month"]
    return (
        weighted_with_coverage.withColumn(
            "month", dates.month_start("transaction_date")
        )
        .groupBy(*dimensions)
        .agg(
            row_count().alias("transactions"),
            count_where("is_missing_chargeback_data").alias("missing_transactions"),
            total("net_revenue_usd", where="is_missing_chargeback_data").alias(
                "unverified_revenue_usd"
            ),
        )
        .withColumn("month", F.date_format("month", "yyyy-MM"))
        .unpivot(metrics, dimensions, "dimension", "value")
        .groupBy("dimension", "value")
        .agg(
            *sum_columns("transactions", "missing_transactions"),
            percent(F.sum("missing_transactions"), F.sum("transactions")).alias(
                "missing_pct"
            ),
            *sum_columns("unverified_revenue_usd"),
        )
    )


def detect_outages(weighted_with_coverage: DataFrame) -> DataFrame:
    """Find each gateway's runs of consecutive days with more than half of the chargeback records missing."""
    outage_days = aggregate_dated_rows(
        weighted_with_coverage,
        ["source", "transaction_date"],
        row_count().alias("transactions"),
        count_where("is_missing_chargeback_data").alias("missing_transactions"),
    ).filter("2 * missing_transactions > transactions")
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy("source").orderBy("transaction_date")
    )
    return (
        outage_days.withColumn("run", F.unix_date("transaction_date") - row_number)
        .groupBy("source", "run")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.count("*").alias("day_count"),
            *sum_columns("transactions", "missing_transactions"),
        )
        .drop("run")
    )
