"""Acceptance, volume and revenue over time, from the daily and summary marts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions import dates
from tendermill.functions.measures import percent
from tendermill.models.marts import GRAIN


def get_daily_acceptance(daily_df: DataFrame) -> DataFrame:
    """Return the daily acceptance rate, oldest first."""
    return daily_df.select(
        "transaction_date",
        "acceptance_rate_pct",
        "accepted_transactions",
        "declined_transactions",
        "total_transactions",
    ).orderBy(F.asc_nulls_last("transaction_date"))


def summarize_acceptance(daily_df: DataFrame) -> DataFrame:
    """Return one row with the date range, mean/min/max daily rate and mean daily volume, ignoring null dates."""
    has_date = F.isnotnull("transaction_date")
    rate = F.when(has_date, F.col("acceptance_rate_pct"))
    return daily_df.agg(
        F.count("transaction_date").alias("day_count"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.avg(rate).alias("avg_acceptance_rate_pct"),
        F.min(rate).alias("min_acceptance_rate_pct"),
        F.max(rate).alias("max_acceptance_rate_pct"),
        F.avg(F.when(has_date, F.col("total_transactions"))).alias(
            "avg_transactions_per_day"
        ),
    )


def filter_recent_days(
    daily_df: DataFrame, days: int, as_of: date | None = None
) -> DataFrame:
    """Return rows from `days` days before `as_of` onward, latest first. `as_of` defaults to the last date with data."""
    date_col = F.col("transaction_date")
    trend_df = daily_df.select(
        date_col,
        "total_transactions",
        "accepted_transactions",
        "daily_net_revenue_usd",
        "acceptance_rate_pct",
    )
    if as_of:
        return trend_df.filter(date_col >= as_of - timedelta(days)).orderBy(
            date_col.desc()
        )
    # The range has at most `days` + 1 dates, so limit first to keep the unpartitioned window small.
    return (
        trend_df.orderBy(date_col.desc_nulls_last())
        .limit(days + 1)
        .withColumn("as_of", F.max(date_col).over(Window.partitionBy()))
        .filter(date_col >= F.date_sub("as_of", days))
        .drop("as_of")
        .orderBy(date_col.desc())
    )


def aggregate_by_week(daily_df: DataFrame) -> DataFrame:
    """Aggregate by week starting on Monday, latest first. The rate is the unweighted mean of the daily rates."""
    return (
        daily_df.groupBy(dates.week_start("transaction_date").alias("week_start"))
        .agg(
            F.sum("total_transactions").alias("weekly_transactions"),
            F.sum("accepted_transactions").alias("weekly_accepted"),
            F.sum("daily_net_revenue_usd").alias("weekly_revenue"),
            F.avg("acceptance_rate_pct").alias("avg_acceptance_rate"),
        )
        .orderBy(F.desc_nulls_last("week_start"))
    )


def aggregate_by_month(daily_df: DataFrame) -> DataFrame:
    """Aggregate by month, with both the mean daily acceptance rate and the pooled monthly rate."""
    return (
        daily_df.groupBy(dates.month_start("transaction_date").alias("month_start"))
        .agg(
            F.count("transaction_date").alias("active_days"),
            F.sum("total_transactions").alias("monthly_transactions"),
            F.sum("accepted_transactions").alias("monthly_accepted"),
            F.sum("chargeback_transactions").alias("monthly_chargebacks"),
            F.sum("daily_net_revenue_usd").alias("monthly_revenue"),
            F.avg("acceptance_rate_pct").alias("avg_acceptance_rate"),
        )
        .withColumn(
            "pooled_acceptance_rate",
            percent("monthly_accepted", "monthly_transactions"),
        )
    )


def get_summary_between(
    summary_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the summary mart's main metrics from `start_date` to `end_date`, inclusive."""
    return (
        summary_df.filter(F.col("transaction_date").between(start_date, end_date))
        .select(
            *GRAIN,
            "total_transactions",
            "accepted_transactions",
            "gross_revenue_usd",
            "net_revenue_usd",
            "acceptance_rate_pct",
        )
        .orderBy(*map(F.asc_nulls_last, GRAIN))
    )
