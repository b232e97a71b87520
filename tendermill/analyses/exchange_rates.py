"""Analyses of the exchange rates recorded on payments: daily rates, conversion error, imputation and outliers.

Payments close in time share the same rate map. Where possible, payments are pre-aggregated by
rate map so that each map is parsed only once.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions import rates
from tendermill.functions.measures import row_count
from tendermill.functions.rates import FOREIGN_CURRENCIES, rate_column
from tendermill.models.conversion import payment_currency_rate, with_usd_conversion
from tendermill.operators.groups import aggregate_dated_rows
from tendermill.operators.joins import (
    REFERENCE_KEY,
    lookup_join,
    size_aware_lookup_join,
)
from tendermill.operators.ordered import forward_fill, exact_medians
from tendermill.storage.scratch import materialize

_RATE_COLUMNS = tuple(map(rate_column, FOREIGN_CURRENCIES))


def compute_daily_rates(payments: DataFrame) -> DataFrame:
    """Compute the daily minimum, median and maximum rate for each quote currency, at full precision."""
    keys = ["transaction_date", "quote_currency"]
    entries = F.explode(F.expr(rates.entries("exchange_rates"))).alias(
        "quote_currency", "entry"
    )
    quotes = (
        _count_daily_rate_maps(payments)
        .select("transaction_date", "copies", entries)
        .groupBy(*keys, F.expr(rates.parse_quote("entry")).alias("rate"))
        .agg(row_count().alias("copies"))
        .filter("rate IS NOT NULL")
    )
    aggs = [
        row_count().alias("quotes"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    ]
    return exact_medians(quotes, keys, "rate", aggs).select(
        *keys, "quotes", "min_rate", F.col("median").alias("median_rate"), "max_rate"
    )


def compute_conversion_gap(payments: DataFrame) -> DataFrame:
    """Compare each currency's reported USD amounts with amounts converted at its unrounded rate."""
    rate_map_totals = payments.groupBy("currency", "exchange_rates").agg(
        F.count("*").alias("payments"),
        F.count("amount").alias("with_amount"),
        F.sum("amount").alias("amount"),
    )
    currency_entry = F.try_element_at(
        F.expr(rates.entries("exchange_rates")), "currency"
    )

    def sum_comparable(column: str) -> Column:
        return F.sum(
            F.when(F.isnotnull("precise") & F.isnotnull("amount_usd"), F.col(column))
        )

    return (
        with_usd_conversion(rate_map_totals)
        .withColumn(
            "entry", F.when(F.col("currency") == "USD", "1").otherwise(currency_entry)
        )
        .withColumn(
            "precise",
            F.col("amount").cast("double") / F.expr(rates.parse_quote("entry")),
        )
        .groupBy("currency")
        .agg(
            F.sum("payments").alias("payments"),
            F.zeroifnull(sum_comparable("with_amount")).alias("comparable_payments"),
            sum_comparable("amount_usd").alias("reported_usd"),
            sum_comparable("precise").alias("precise_usd"),
        )
        .withColumn("reported_to_precise", F.try_divide("reported_usd", "precise_usd"))
    )


def impute_missing_rates(payments: DataFrame) -> DataFrame:
    """Convert payments with a missing or zero rate to USD by forward-filling the latest rate from any payment.

    Only rates at or before the payment's timestamp are used. Timestamp ties resolve to the lowest rate.
    """
    timestamp_col = "transaction_timestamp"
    needs_imputation = (
        _is_foreign()
        & F.isnotnull("amount")
        & (F.zeroifnull(payment_currency_rate()) == 0)
    )
    payment_to_impute = F.when(
        needs_imputation, F.struct(REFERENCE_KEY, "currency", "amount")
    )
    parsed_rates = materialize(
        payments.select(timestamp_col, *_RATE_COLUMNS, payment_to_impute.alias("gap")),
        "rates",
    ).filter(F.isnotnull(timestamp_col))

    def min_positive_rate(column: str) -> Column:
        rate = F.min(F.when(F.col(column) > 0, F.col(column)))
        return F.when(
            rate.isNotNull(),
            F.struct(F.col(timestamp_col).alias("rate_timestamp"), rate.alias("rate")),
        ).alias(column)

    rates_by_timestamp = parsed_rates.groupBy(timestamp_col).agg(
        F.count("gap").alias("gaps"), *map(min_positive_rate, _RATE_COLUMNS)
    )
    filled_rates = (
        forward_fill(rates_by_timestamp, timestamp_col, _RATE_COLUMNS)
        .filter("gaps > 0")
        .select(timestamp_col, _unpivot_rates("donor"))
    )
    return (
        lookup_join(
            parsed_rates.filter("gap IS NOT NULL").select(timestamp_col, "gap.*"),
            filled_rates,
            [timestamp_col, "currency"],
        )
        .select(REFERENCE_KEY, timestamp_col, "currency", "amount", "donor.*")
        .withColumn("repaired_amount_usd", _convert_to_usd("rate"))
    )


def find_rate_outliers(payments: DataFrame, tolerance: Decimal) -> DataFrame:
    """Return payments whose rate deviates from their currency's daily median by more than `tolerance` (a fraction)."""
    keys = ["transaction_date", "currency"]
    # Only the parsed rates are needed, so pass placeholder payment columns to the conversion.
    placeholder_columns = {"amount": F.lit(None), "currency": F.lit("USD")}
    rate_maps = with_usd_conversion(
        _count_daily_rate_maps(payments).withColumns(placeholder_columns)
    )
    quotes = (
        materialize(
            rate_maps.select(
                "transaction_date", "exchange_rates", "copies", *_RATE_COLUMNS
            ),
            "sheets",
        )
        .select("transaction_date", "exchange_rates", "copies", _unpivot_rates("rate"))
        .filter("rate > 0")
    )
    daily_medians = exact_medians(
        quotes.groupBy(*keys, "rate").agg(row_count().alias("copies")), keys, "rate"
    )
    # Rates and medians are decimals, so the comparison is exact at the tolerance boundary.
    is_outlier = F.abs(F.col("rate") - F.col("median")) > F.col("median") * F.lit(
        tolerance
    )
    outliers = lookup_join(quotes, daily_medians, keys, "inner").filter(is_outlier)
    return size_aware_lookup_join(
        payments.filter(_is_foreign()), outliers, [*keys, "exchange_rates"], "inner"
    ).select(
        REFERENCE_KEY,
        *keys,
        "amount",
        "rate",
        F.col("median").cast("double").alias("day_median_rate"),
        _convert_to_usd("rate").alias("amount_usd"),
        _convert_to_usd("median").alias("usd_at_median"),
    )


def _count_daily_rate_maps(payments: DataFrame) -> DataFrame:
    return aggregate_dated_rows(
        payments, ["transaction_date", "exchange_rates"], F.count("*").alias("copies")
    )


def _is_foreign() -> Column:
    return F.col("currency").isin(*FOREIGN_CURRENCIES)


def _unpivot_rates(value_col: str) -> Column:
    """Unpivot the rate columns into one row per foreign `currency`, with the values in `value_col`."""
    pairs = [
        column
        for code in FOREIGN_CURRENCIES
        for column in (F.lit(code), rate_column(code))
    ]
    return F.stack(F.lit(len(FOREIGN_CURRENCIES)), *pairs).alias("currency", value_col)


def _convert_to_usd(rate_col: str) -> Column:
    return F.col("amount").cast("double") / F.col(rate_col).cast("double")
