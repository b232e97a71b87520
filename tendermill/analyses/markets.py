"""Revenue and declined amounts by country and currency. A market is a (country, currency) pair.

Window functions run over daily or monthly aggregates, whose row count does not grow with payment volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions import dates
from tendermill.functions.measures import count_where, percent, row_count, total
from tendermill.models.marts import MARKET_KEYS
from tendermill.operators.groups import (
    aggregate_dated_rows,
    sum_columns,
    with_empty_groups,
)

DECLINED_THRESHOLD_USD = 25_000_000.0


def filter_by_declined_amount(country_mart: DataFrame, threshold: float) -> DataFrame:
    """Return markets whose declined amount exceeds `threshold` USD, largest first."""
    declined_usd = F.col("total_declined_amount_usd")
    return (
        country_mart.filter(declined_usd > threshold)
        .select(
            *MARKET_KEYS,
            declined_usd,
            "declined_transactions",
            "total_transactions",
            "decline_rate_pct",
        )
        .withColumn("declined_amount_millions", F.round(declined_usd / 1e6, 2))
        .orderBy(declined_usd.desc())
    )


def top_by_net_revenue(country_mart: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` markets by net revenue."""
    top_markets = _top_markets(country_mart, "total_net_revenue_usd", limit)
    return top_markets.select(
        *MARKET_KEYS,
        "total_net_revenue_usd",
        "acceptance_rate_pct",
        "chargeback_rate_pct",
    )


def top_by_chargeback_rate(country_mart: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` markets by chargeback rate among those with chargebacks. No minimum volume applies."""
    top_markets = _top_markets(
        country_mart.filter("chargeback_transactions > 0"), "chargeback_rate_pct", limit
    )
    return top_markets.select(
        *MARKET_KEYS,
        "chargeback_transactions",
        "total_net_revenue_usd",
        "chargeback_rate_pct",
    )


def aggregate_by_currency(country_mart: DataFrame) -> DataFrame:
    """Compute country count, volume and revenue per currency. Both rates are unweighted averages across markets."""
    return (
        country_mart.groupBy("currency")
        .agg(
            F.count("country").alias("countries_count"),
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("accepted_transactions").alias("total_accepted"),
            F.sum("total_net_revenue_usd").alias("total_revenue"),
            F.avg("acceptance_rate_pct").alias("avg_acceptance_rate"),
            F.avg("chargeback_rate_pct").alias("avg_chargeback_rate"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"))
    )


def rollup_revenue(weighted_txns: DataFrame) -> DataFrame:
    """Aggregate revenue by (month, country, currency), by (month, country), by month and overall.

    `level` identifies a row's finest grouping column, which distinguishes subtotals from nulls in the data.
    Unlike `DataFrame.rollup`, this returns a grand total row even for empty input.
    """
    monthly_market_totals = weighted_txns.groupBy(
        dates.month_start("transaction_date").alias("month_start"), *MARKET_KEYS
    ).agg(
        row_count().alias("transactions"),
        total("gross_revenue_usd").alias("gross_revenue_usd"),
        total("net_revenue_usd").alias("net_revenue_usd"),
        total("gross_revenue_usd", where="is_chargeback").alias("lost_revenue_usd"),
    )
    exploded_levels = monthly_market_totals.withColumn(
        "level", F.explode(F.lit(["currency", "country", "month", "total"]))
    )
    level = F.col("level")
    return (
        with_empty_groups(exploded_levels, "level", ["total"])
        .groupBy(
            level,
            F.when(level != "total", F.col("month_start")).alias("month_start"),
            F.when(level.isin("country", "currency"), F.col("country")).alias(
                "country"
            ),
            F.when(level == "currency", F.col("currency")).alias("currency"),
        )
        .agg(
            *sum_columns(
                "transactions",
                "gross_revenue_usd",
                "net_revenue_usd",
                "lost_revenue_usd",
            )
        )
    )


def compute_monthly_growth(weighted_txns: DataFrame) -> DataFrame:
    """Compute each country's monthly net revenue, month-over-month growth, revenue share and rank."""
    keys = ["country", dates.month_start("transaction_date").alias("month_start")]
    revenue = F.col("net_revenue_usd")
    previous_revenue = F.col("previous_net_revenue_usd")
    country_window = Window.partitionBy("country").orderBy("month_start")
    month_window = Window.partitionBy("month_start")
    is_consecutive_month = F.lag("month_start").over(country_window) == F.add_months(
        "month_start", -1
    )
    month_total = F.sum(revenue).over(month_window)
    return (
        aggregate_dated_rows(
            weighted_txns, keys, total("net_revenue_usd").alias("net_revenue_usd")
        )
        .withColumn(
            "previous_net_revenue_usd",
            F.when(is_consecutive_month, F.lag(revenue).over(country_window)),
        )
        .withColumns(
            {
                "growth_pct": F.when(
                    previous_revenue > 0,
                    percent(revenue - previous_revenue, previous_revenue),
                ),
                "share_pct": F.when(month_total > 0, percent(revenue, month_total)),
                "revenue_rank": F.rank()
                .over(month_window.orderBy(F.round(revenue, 2).desc()))
                .cast("bigint"),
            }
        )
    )


def find_threshold_crossings(weighted_txns: DataFrame, threshold: float) -> DataFrame:
    """Find the first date on which each country's cumulative declined amount exceeded `threshold` USD."""
    daily_declines = aggregate_dated_rows(
        weighted_txns.filter("is_declined"),
        ["country", "transaction_date"],
        total("amount_usd").alias("usd"),
        count_where(F.isnotnull("amount_usd")).alias("declines"),
    ).filter("declines > 0")
    country_window = Window.partitionBy("country")
    cumulative_window = country_window.orderBy("transaction_date")
    return (
        daily_declines.withColumns(
            {
                "running_usd": F.sum("usd").over(cumulative_window),
                "running_declines": F.sum("declines").over(cumulative_window),
                "final_usd": F.sum("usd").over(country_window),
            }
        )
        .filter(F.col("running_usd") > threshold)
        .groupBy("country")
        .agg(
            F.min("transaction_date").alias("crossed_on"),
            F.min_by("running_usd", "transaction_date").alias(
                "declined_usd_at_crossing"
            ),
            F.min_by("running_declines", "transaction_date").alias(
                "declines_at_crossing"
            ),
            F.max("final_usd").alias("total_declined_usd"),
        )
    )


def _top_markets(country_mart: DataFrame, metric: str, limit: int) -> DataFrame:
    return country_mart.orderBy(
        F.desc_nulls_last(metric), *map(F.asc_nulls_last, MARKET_KEYS)
    ).limit(limit)
