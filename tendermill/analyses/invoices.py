"""Invoice retries and double charges. An invoice is identified by its country and a non-empty `ref`.

Attempts are compared with a single per-invoice aggregate rather than pairwise, so the cost is linear
in the number of attempts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions import dates
from tendermill.functions.measures import percent
from tendermill.models.staging import stage_payments
from tendermill.operators.joins import (
    REFERENCE_KEY,
    large_lookup,
    drop_null_references,
    size_aware_lookup_join,
)

INVOICE_KEYS = ("country", "ref")


def summarize_retry_outcomes(payments: DataFrame, window_hours: int) -> DataFrame:
    """Count declined invoices retried and recovered within `window_hours` per country, with mean recovery time."""
    attempts = payments.filter("ref != ''")
    first_declines = (
        attempts.filter("state = 'DECLINED'")
        .groupBy(*INVOICE_KEYS)
        .agg(F.min("transaction_timestamp").alias("declined_at"))
        .filter("declined_at IS NOT NULL")
    )
    elapsed_seconds = F.col("wait")
    is_retry = (elapsed_seconds > 0) & (elapsed_seconds <= window_hours * 3600)
    return (
        large_lookup(attempts, first_declines, INVOICE_KEYS, "inner")
        .withColumn(
            "wait", dates.seconds_between("declined_at", "transaction_timestamp")
        )
        .groupBy(*INVOICE_KEYS)
        .agg(
            F.bool_or(is_retry).alias("retried"),
            F.min(
                F.when(is_retry & (F.col("state") == "ACCEPTED"), elapsed_seconds)
            ).alias("paid_after"),
        )
        .groupBy("country")
        .agg(
            F.count("*").alias("declined_invoices"),
            F.count_if("retried").alias("retried_invoices"),
            F.count("paid_after").alias("recovered_invoices"),
            percent(F.count("paid_after"), F.count("*")).alias("recovery_rate_pct"),
            F.avg("paid_after").alias("avg_seconds_to_recover"),
        )
    )


def find_double_charges(acceptance_report: DataFrame) -> DataFrame:
    """Return invoices with accepted, positive payments under multiple references, and the outstanding refund.

    Rows with the same reference count as one charge, and the largest charge is assumed to be legitimate. Accepted
    negative payments are credits that reduce `outstanding_usd`. A metric that depends on a charge or credit with no
    USD amount is null rather than understated; `unpriced_charges` counts such charges.
    """
    accepted = drop_null_references(acceptance_report).filter(
        "state = 'ACCEPTED' AND ref != ''"
    )
    # Few invoices have multiple accepted rows, so filter to those before parsing.
    candidate_invoices = (
        accepted.groupBy(*INVOICE_KEYS).count().filter("count > 1").drop("count")
    )
    charges_and_credits = (
        stage_payments(
            size_aware_lookup_join(accepted, candidate_invoices, INVOICE_KEYS, "semi")
        )
        .filter("amount != 0")
        .groupBy(*INVOICE_KEYS, REFERENCE_KEY, (F.col("amount") > 0).alias("is_charge"))
        .agg(
            F.min("transaction_timestamp").alias("at"),
            F.max(F.abs("amount_usd")).alias("usd"),
        )
    )
    is_charge = F.col("is_charge")
    amount_usd = F.col("usd")

    def sum_if_complete(condition: Column) -> Column:
        return F.when(
            ~F.bool_or(condition & amount_usd.isNull()),
            F.sum(F.when(condition, amount_usd).otherwise(0.0)),
        )

    refund_due = F.col("excess_usd") - F.col("credited_usd")
    return (
        charges_and_credits.groupBy(*INVOICE_KEYS)
        .agg(
            F.count_if(is_charge).alias("charges"),
            F.count_if(is_charge & amount_usd.isNull()).alias("unpriced_charges"),
            F.min(F.when(is_charge, F.col("at"))).alias("first_charged_at"),
            F.max(F.when(is_charge, F.col("at"))).alias("last_charged_at"),
            sum_if_complete(is_charge).alias("charged_usd"),
            (sum_if_complete(is_charge) - F.max(F.when(is_charge, amount_usd))).alias(
                "excess_usd"
            ),
            sum_if_complete(~is_charge).alias("credited_usd"),
        )
        .filter("charges > 1")
        .withColumn(
            "outstanding_usd", F.when(refund_due < 0, 0.0).otherwise(refund_due)
        )
    )
