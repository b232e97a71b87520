"""Row-level business rules for payments and transactions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions import rates
from tendermill.models.conversion import payment_currency_rate, with_usd_conversion
from tendermill.models.staging import STATES, stage_payments
from tendermill.operators.joins import REFERENCE_KEY, size_aware_lookup_join
from tendermill.operators.repeats import repeat_rows
from tendermill.quality.references import find_duplicate_references
from tendermill.sources.reports import ACCEPTANCE
from tendermill.storage.scratch import materialize
from tendermill.storage.store import WriteTransaction

CLEAN = "clean_payments"
QUARANTINE = "quarantined_payments"


def payment_violation_flags() -> dict[str, Column]:
    """Return row-level violation flags for staged payments. Flags are never null, and a null state passes."""
    return {
        "null_reference": F.isnull(REFERENCE_KEY),
        "no_timestamp": F.isnull("transaction_timestamp"),
        "no_usd_amount": F.isnull("amount_usd"),
        "unexpected_state": F.isnotnull("state") & ~F.col("state").isin(*STATES),
    }


def quarantine_invalid_payments(txn: WriteTransaction, report: DataFrame) -> None:
    """Overwrite `CLEAN` with valid staged payments, and `QUARANTINE` with invalid raw rows and violation flags."""
    with_raw = report.withColumn("raw", F.struct(*ACCEPTANCE.columns))
    staged = stage_payments(with_raw, keep=["raw"])
    staged_columns = staged.drop("raw").columns

    row_flags = payment_violation_flags()
    flags = {
        "null_reference": row_flags.pop("null_reference"),
        "repeated_reference": F.isnotnull("row_count"),
        **row_flags,
    }
    failure = F.when(reduce(or_, map(F.col, flags)), F.struct("raw.*", *flags))
    flagged = size_aware_lookup_join(
        staged, find_duplicate_references(report), [REFERENCE_KEY]
    ).withColumns(flags)
    txn.drop(CLEAN, QUARANTINE)
    txn.append_split(
        flagged.select(*staged_columns, failure.alias("failure")),
        destination=F.when(F.isnull("failure"), CLEAN).otherwise(QUARANTINE),
        columns={CLEAN: staged_columns, QUARANTINE: ["failure"]},
    )
    # Raw and staged column names collide, so the single-pass write nested the few invalid rows in a struct. Flatten it.
    txn.replace(QUARANTINE, txn.read(QUARANTINE).select("failure.*"))


def find_unaccepted_chargebacks(weighted_df: DataFrame) -> DataFrame:
    """Return transactions that were charged back without having been accepted."""
    return _list_violations(
        weighted_df.filter("is_chargeback AND NOT is_accepted"), "state", "amount_usd"
    )


def find_net_above_gross(weighted_df: DataFrame) -> DataFrame:
    """Return transactions whose net revenue exceeds gross revenue. The two differ only after a chargeback."""
    violations = weighted_df.filter("net_revenue_usd > gross_revenue_usd")
    return _list_violations(
        violations, "amount", "gross_revenue_usd", "net_revenue_usd"
    )


def count_exchange_rate_issues(payments: DataFrame) -> DataFrame:
    """Count payments by currency and exchange rate issue, including those with no issue."""
    # Payments close in time share the same rates JSON, so parse it once per currency and convert a unit amount.
    rate_groups = payments.groupBy("currency", "exchange_rates").agg(
        F.count("*").alias("payments"),
        F.count("amount").alias("with_amount"),
        F.lit(1).alias("amount"),
    )
    rate = F.col("own_rate")
    rate_status = (
        F.when(rate > 0, "ok")
        .when(rate == 0, "zero_rate")
        .when(rate < 0, "negative_rate")
        .when(~F.expr(rates.is_json_object("exchange_rates")), "unreadable_rates")
        .when(F.col("currency").isin(*rates.CURRENCIES), "missing_rate")
        .otherwise("unsupported_currency")
    )
    converted_count = F.when(F.isnull("amount_usd"), 0).otherwise(F.col("with_amount"))
    return (
        with_usd_conversion(rate_groups)
        .withColumn("own_rate", payment_currency_rate())
        .groupBy("currency", rate_status.alias("finding"))
        .agg(
            F.sum("payments").alias("payments"),
            F.sum(F.col("payments") - converted_count).alias("without_usd_amount"),
        )
    )


def _list_violations(weighted_df: DataFrame, *detail_columns: str) -> DataFrame:
    """Expand weighted rows to one row per transaction, with its identifying columns and `detail_columns`."""
    violations = weighted_df.select(
        REFERENCE_KEY,
        "transaction_date",
        "country",
        "currency",
        *detail_columns,
        "copies"
    )
    return repeat_rows(materialize(violations, "offending")).drop("copy")
