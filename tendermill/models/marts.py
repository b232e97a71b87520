"""The three marts and the partial aggregates they are rolled up from.

A partial aggregate holds only measures that can be re-aggregated exactly (counts, sums, min/max), keyed
by date, country and currency. A mart therefore gives the same result from transaction-level measures as
from daily aggregates per market, and a single pass over the transactions can feed all three.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY = "mart_daily_metrics"
COUNTRY = "mart_country_metrics"
SUMMARY = "mart_payment_summary"

# The subfolder of a warehouse that holds the marts.
MARTS_FOLDER = "analytics"

MARKET_KEYS = ("country", "currency")
GRAIN = ("transaction_date", *MARKET_KEYS)

# Measure name -> (aggregate function, SQL expression for one weighted transaction).
_MEASURES = {
    "transactions": (F.sum, "copies"),
    "accepted": (F.sum, "if(is_accepted, copies, 0)"),
    "declined": (F.sum, "if(is_declined, copies, 0)"),
    "chargebacks": (F.sum, "if(is_chargeback, copies, 0)"),
    "with_cvv": (F.sum, "if(cvv_provided, copies, 0)"),
    "accepted_with_cvv": (F.sum, "if(is_accepted AND cvv_provided, copies, 0)"),
    "with_amount": (F.sum, "if(amount_usd IS NOT NULL, copies, 0)"),
    "accepted_with_amount": (
        F.sum,
        "if(is_accepted AND amount_usd IS NOT NULL, copies, 0)",
    ),
    "all_usd": (F.sum, "amount_usd * copies"),
    "gross_usd": (F.sum, "gross_revenue_usd * copies"),
    "net_usd": (F.sum, "net_revenue_usd * copies"),
    "chargeback_usd": (F.sum, "if(is_chargeback, amount_usd * copies, 0D)"),
    "declined_usd": (F.sum, "if(is_declined, amount_usd * copies, 0D)"),
    "least_accepted_usd": (F.min, "if(is_accepted, amount_usd, NULL)"),
    "greatest_accepted_usd": (F.max, "if(is_accepted, amount_usd, NULL)"),
}

# Metrics shared by several marts, defined in terms of the measures above.
_COUNTS = (
    "sum(transactions) AS total_transactions",
    "sum(accepted) AS accepted_transactions",
    "sum(declined) AS declined_transactions",
    "sum(chargebacks) AS chargeback_transactions",
)
_AVERAGES = (
    "try_divide(sum(gross_usd), sum(accepted_with_amount)) AS avg_accepted_amount_usd",
    "try_divide(sum(all_usd), sum(with_amount)) AS avg_transaction_amount_usd",
)
_ACCEPTANCE_RATE = "100D * sum(accepted) / sum(transactions) AS acceptance_rate_pct"
_DECLINE_RATE = "100D * sum(declined) / sum(transactions) AS decline_rate_pct"
# The numerator counts chargebacks in any state and the denominator only accepted payments, so this can exceed 100.
_CHARGEBACK_RATE = (
    "try_divide(100D * sum(chargebacks), sum(accepted)) AS chargeback_rate_pct"
)


def transaction_measures(weighted: DataFrame) -> DataFrame:
    """Return the grain columns and measures for each weighted transaction."""
    return weighted.selectExpr(*GRAIN, *(expr for _, expr in _MEASURES.values())).toDF(
        *GRAIN, *_MEASURES
    )


def aggregate_by_market_day(weighted: DataFrame) -> DataFrame:
    """Aggregate the measures by date, country and currency."""
    aggregates = (
        agg_func(name).alias(name) for name, (agg_func, _) in _MEASURES.items()
    )
    return transaction_measures(weighted).groupBy(*GRAIN).agg(*aggregates)


def daily_metrics(tallied: DataFrame) -> DataFrame:
    """Compute counts, revenue, average amounts and rates per day. Null dates form their own group."""
    metrics = (
        *_COUNTS,
        "sum(gross_usd) AS daily_gross_revenue_usd",
        "sum(net_usd) AS daily_net_revenue_usd",
        "sum(chargeback_usd) AS daily_chargeback_amount_usd",
        *_AVERAGES,
        _ACCEPTANCE_RATE,
        _DECLINE_RATE,
        _CHARGEBACK_RATE,
        "count(DISTINCT country) AS unique_countries",
        "count(DISTINCT currency) AS unique_currencies",
    )
    return tallied.groupBy("transaction_date").agg(*map(F.expr, metrics))


def country_metrics(tallied: DataFrame) -> DataFrame:
    """Compute all-time counts, revenue, declined amounts, rates and CVV metrics per country and currency."""
    metrics = (
        *_COUNTS,
        "sum(gross_usd) AS total_gross_revenue_usd",
        "sum(net_usd) AS total_net_revenue_usd",
        "sum(chargeback_usd) AS total_chargeback_amount_usd",
        "sum(declined_usd) AS total_declined_amount_usd",
        *_AVERAGES,
        "min(least_accepted_usd) AS min_accepted_amount_usd",
        "max(greatest_accepted_usd) AS max_accepted_amount_usd",
        _ACCEPTANCE_RATE,
        _DECLINE_RATE,
        _CHARGEBACK_RATE,
        "sum(with_cvv) AS transactions_with_cvv",
        "try_divide(100D * sum(accepted_with_cvv), sum(with_cvv)) AS cvv_acceptance_rate_pct",
        "min(transaction_date) AS first_transaction_date",
        "max(transaction_date) AS last_transaction_date",
    )
    return tallied.groupBy(*MARKET_KEYS).agg(*map(F.expr, metrics))


def payment_summary(tallied: DataFrame) -> DataFrame:
    """Compute counts, revenue, average amounts and rates per day, country and currency."""
    metrics = (
        *_COUNTS,
        "sum(gross_usd) AS gross_revenue_usd",
        "sum(net_usd) AS net_revenue_usd",
        "sum(chargeback_usd) AS chargeback_amount_usd",
        *_AVERAGES,
        _ACCEPTANCE_RATE,
        _CHARGEBACK_RATE,
    )
    return tallied.groupBy(*GRAIN).agg(*map(F.expr, metrics))


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    DAILY: daily_metrics,
    COUNTRY: country_metrics,
    SUMMARY: payment_summary,
}
