"""Acceptance rate breakdowns and per-country trends.

Window functions run over daily or monthly aggregates, whose row count does not grow with payment volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions import dates
from tendermill.functions.measures import (
    amount_band,
    binomial_z,
    count_where,
    percent,
    row_count,
    total,
)
from tendermill.operators.groups import aggregate_dated_rows, sum_columns

# Flag a day as a drop if its accepted count is more than this many standard deviations below the trailing baseline.
DROP_Z_THRESHOLD = 3
BASELINE_DAYS = 28
MIN_BASELINE_TRANSACTIONS = 30


def acceptance_count_aggs() -> list[Column]:
    """Return the `transactions` and `accepted` aggregate expressions for weighted transactions."""
    return [
        row_count().alias("transactions"),
        count_where("is_accepted").alias("accepted"),
    ]


def aggregate_by_cvv(weighted_txns: DataFrame) -> DataFrame:
    """Compute each country's acceptance rate with and without a CVV."""
    return (
        weighted_txns.groupBy("country", "cvv_provided")
        .agg(
            row_count().alias("transaction_count"),
            count_where("is_accepted").alias("accepted_count"),
        )
        .withColumn(
            "acceptance_rate_pct", percent("accepted_count", "transaction_count")
        )
        .orderBy(F.asc_nulls_last("country"), "cvv_provided")
    )


def aggregate_by_weekday_hour(weighted_txns: DataFrame) -> DataFrame:
    """Compute volume and rates by day of week (Sunday is 0) and hour of day."""
    keys = [
        "transaction_day_of_week",
        F.hour("transaction_timestamp").cast("bigint").alias("hour_of_day"),
    ]
    chargeback_count = count_where("is_chargeback").alias("chargebacks")
    return _with_rates(
        aggregate_dated_rows(
            weighted_txns, keys, *acceptance_count_aggs(), chargeback_count
        )
    )


def aggregate_by_amount_band(weighted_txns: DataFrame) -> DataFrame:
    """Compute volume, declined amount and rates by amount band, with and without a CVV."""
    band_totals = weighted_txns.groupBy(
        amount_band("amount_usd").alias("band"), "cvv_provided"
    ).agg(
        *acceptance_count_aggs(),
        count_where("is_chargeback").alias("chargebacks"),
        total("amount_usd", where="is_declined").alias("declined_amount_usd"),
    )
    return _with_rates(band_totals)


def compute_rolling_rates(
    weighted_txns: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute each country's daily acceptance rate and its pooled rolling rate for each length in `window_days`."""
    metrics = {"acceptance_rate_pct": percent("accepted", "transactions")}
    for days in window_days:
        rolling_window = dates.trailing_days_window(
            ["country"], "transaction_date", days - 1
        )
        transactions = F.sum("transactions").over(rolling_window)
        metrics[f"transactions_{days}d"] = transactions
        metrics[f"acceptance_rate_{days}d_pct"] = percent(
            F.sum("accepted").over(rolling_window), transactions
        )
    return (
        _aggregate_by_country_day(weighted_txns).withColumns(metrics).drop("accepted")
    )


def compare_to_baseline(daily_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each day's `accepted` / `transactions` rate with the trailing baseline for the same keys.

    Adds `baseline_transactions`, `baseline_rate` (a fraction), `z_score` and `is_drop`.
    """
    baseline_window = dates.trailing_days_window(
        keys, "transaction_date", BASELINE_DAYS, 1
    )
    baseline_transactions = F.sum("transactions").over(baseline_window)
    z_score = F.round(binomial_z("accepted", "transactions", "baseline_rate"), 6)
    has_baseline = F.col("baseline_transactions") >= MIN_BASELINE_TRANSACTIONS
    return (
        daily_counts.withColumns(
            {
                "baseline_transactions": F.zeroifnull(baseline_transactions),
                "baseline_rate": F.sum("accepted").over(baseline_window)
                / baseline_transactions,
            }
        )
        .withColumn("z_score", F.when(has_baseline, z_score))
        .withColumn("is_drop", F.zeroifnull("z_score") < -DROP_Z_THRESHOLD)
    )


def flag_acceptance_drops(weighted_txns: DataFrame) -> DataFrame:
    """Return one row per country and day, flagging acceptance rates significantly below the country's baseline."""
    return compare_to_baseline(
        _aggregate_by_country_day(weighted_txns), ["country"]
    ).select(
        "country",
        "transaction_date",
        "transactions",
        "accepted",
        "baseline_transactions",
        (100 * F.col("baseline_rate")).alias("baseline_rate_pct"),
        "z_score",
        "is_drop",
    )


def decompose_monthly_change(weighted_txns: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in overall acceptance rate by country, in percentage points.

    The mix effect comes from the change in a country's volume share, and the rate effect from the change in
    its own rate. If a country is missing from one of the two months, its rate from the other month is used.
    """
    keys = ["country", dates.month_start("transaction_date").alias("month")]
    # Emit each month twice: as the current period, and as the next month's previous period.
    stack_expr = """
        stack(2, month, transactions, accepted, 0L, 0L, add_months(month, 1), 0L, 0L, transactions, accepted)
        AS (month_start, transactions, accepted, previous_transactions, previous_accepted)"""
    month_pairs = (
        aggregate_dated_rows(weighted_txns, keys, *acceptance_count_aggs())
        .selectExpr("country", stack_expr)
        .groupBy("month_start", "country")
        .agg(
            *sum_columns(
                "transactions", "accepted", "previous_transactions", "previous_accepted"
            )
        )
    )

    month_window = Window.partitionBy("month_start")
    shares = {
        "share": F.try_divide("transactions", F.sum("transactions").over(month_window)),
        "previous_share": F.try_divide(
            "previous_transactions", F.sum("previous_transactions").over(month_window)
        ),
    }
    share, previous_share = map(F.col, shares)
    rate = percent("accepted", "transactions")
    previous_rate = percent("previous_accepted", "previous_transactions")
    return (
        month_pairs.withColumns(shares)
        .filter(share.isNotNull() & previous_share.isNotNull())
        .select(
            "month_start",
            "country",
            "transactions",
            "previous_transactions",
            ((share - previous_share) * F.coalesce(previous_rate, rate)).alias(
                "mix_effect_points"
            ),
            (share * F.zeroifnull(rate - previous_rate)).alias("rate_effect_points"),
        )
    )


def _aggregate_by_country_day(weighted_txns: DataFrame) -> DataFrame:
    return aggregate_dated_rows(
        weighted_txns, ["country", "transaction_date"], *acceptance_count_aggs()
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "acceptance_rate_pct": percent("accepted", "transactions"),
            "chargeback_rate_pct": percent("chargebacks", "accepted"),
        }
    )
