"""Staging logic that parses exchange rates and converts amounts to US dollars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions import rates
from tendermill.functions.rates import CURRENCIES, rate_column


def _rate_expressions(rates_json: str) -> dict[str, str]:
    return {code: rates.extract_rate(rates_json, code) for code in CURRENCIES}


# Successive projections that derive the staged columns from `exchange_rates`, `currency` and `amount`.
CONVERSION_STEPS = (
    ("*", f"{rates.to_compact_json('exchange_rates')} AS sheet"),
    # Lets queries that only need `amount_usd` skip parsing the rates JSON for USD payments.
    ("*", "if(currency = 'USD', NULL, sheet) AS needed_sheet"),
    (
        "* EXCEPT (sheet, needed_sheet)",
        *(
            f"{rate} AS {rate_column(code)}"
            for code, rate in _rate_expressions("sheet").items()
        ),
        f"{rates.to_usd('amount', 'currency', _rate_expressions('needed_sheet'))} AS amount_usd",
    ),
)


def with_usd_conversion(df: DataFrame) -> DataFrame:
    """Add the five staged rate columns and `amount_usd`, derived from `amount`, `currency` and `exchange_rates`."""
    for projection in CONVERSION_STEPS:
        df = df.selectExpr(*projection)
    return df


def payment_currency_rate() -> Column:
    """Return the staged rate for the row's currency, or null if it is not one of the five supported currencies."""
    currency = F.col("currency")
    return F.coalesce(
        *(F.when(currency == code, F.col(rate_column(code))) for code in CURRENCIES)
    )
