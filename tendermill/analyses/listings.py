"""Top-N queries over individual transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.measures import total
from tendermill.models.transactions import weighted_transactions
from tendermill.operators.joins import (
    REFERENCE_KEY,
    lookup_join,
    semi_join_on_reference,
)
from tendermill.storage.scratch import materialize


def get_latest_accepted(
    payments: DataFrame, chargebacks: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` accepted transactions, ordered by date and then USD amount, both descending."""
    columns = (
        REFERENCE_KEY,
        "transaction_date",
        "country",
        "currency",
        "state",
        "amount_usd",
    )
    sort_keys = [
        *map(F.desc_nulls_last, ("transaction_date", "amount_usd")),
        *map(F.asc_nulls_last, (REFERENCE_KEY, "country", "currency")),
    ]
    # Each payment yields at least one transaction, so the limit can be applied before joining chargebacks.
    latest = materialize(
        payments.filter("state = 'ACCEPTED'")
        .select(*columns)
        .orderBy(*sort_keys)
        .limit(limit),
        "latest",
    )
    weighted_txns = weighted_transactions(
        latest, semi_join_on_reference(chargebacks, latest)
    )
    label = F.when(F.col("is_chargeback"), "Yes").otherwise("No")
    return (
        _expand_weighted_rows(weighted_txns, limit)
        .select(*columns, "is_chargeback", label.alias("has_chargeback"))
        .orderBy(*sort_keys, "is_chargeback")
        .limit(limit)
    )


def get_largest_chargebacks(weighted_txns: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` largest charged-back transactions per country, with the country's total chargeback amount."""
    columns = (REFERENCE_KEY, "transaction_timestamp", "amount_usd")
    charged_back = weighted_txns.filter("is_chargeback").select(
        "country", *columns, "copies"
    )
    with_usd_amount = materialize(charged_back, "chargebacks").filter(
        "amount_usd IS NOT NULL"
    )

    def top_n_per_country(df: DataFrame) -> DataFrame:
        # Spark pushes down the row_number limit, so each task shuffles at most `limit` rows per country.
        sort_keys = (
            F.desc("amount_usd"),
            REFERENCE_KEY,
            F.asc_nulls_last("transaction_timestamp"),
        )
        row_number = F.row_number().over(
            Window.partitionBy("country").orderBy(*sort_keys)
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= limit)

    largest = top_n_per_country(
        _expand_weighted_rows(top_n_per_country(with_usd_amount), limit)
    )
    totals = with_usd_amount.groupBy("country").agg(
        total("amount_usd").alias("country_chargeback_usd")
    )
    return lookup_join(
        largest.select("country", F.col("place").cast("bigint"), *columns),
        totals,
        ["country"],
        "inner",
    )


def _expand_weighted_rows(weighted_txns: DataFrame, limit: int) -> DataFrame:
    """Repeat each row `copies` times, capped at the top-N `limit`."""
    return weighted_txns.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(limit))))
    )
