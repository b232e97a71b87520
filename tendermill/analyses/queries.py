"""Entry points that run each analysis against a data directory."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tendermill.analyses import (
    acceptance,
    coverage,
    exchange_rates,
    feeds,
    invoices,
    listings,
    markets,
    periods,
)
from tendermill.analyses.drop_causes import find_drop_causes
from tendermill.analyses.markets import DECLINED_THRESHOLD_USD
from tendermill.analyses.restatements import compute_restatements
from tendermill.analyses.revenue_history import (
    build_change_journal,
    build_monthly_snapshots,
)
from tendermill.models import derived
from tendermill.models.marts import COUNTRY, DAILY, SUMMARY
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK
from tendermill.storage.store import Store


def acceptance_rate_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily acceptance rate."""
    return periods.get_daily_acceptance(derived.read_mart(spark, data_dir, DAILY))


def acceptance_rate_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date range, the mean/min/max daily acceptance rate and the mean daily volume."""
    return periods.summarize_acceptance(derived.read_mart(spark, data_dir, DAILY))


def recent_daily_trend(
    spark: SparkSession, data_dir: str, days: int = 30, as_of: date | None = None
) -> DataFrame:
    """Return volume, net revenue and acceptance rate for the most recent days."""
    return periods.filter_recent_days(
        derived.read_mart(spark, data_dir, DAILY), days, as_of
    )


def weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, net revenue and acceptance by calendar week."""
    return periods.aggregate_by_week(derived.read_mart(spark, data_dir, DAILY))


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, chargebacks, net revenue and acceptance by calendar month."""
    return periods.aggregate_by_month(derived.read_mart(spark, data_dir, DAILY))


def summary_for_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 1, 1),
    last: date = date(2019, 1, 31),
) -> DataFrame:
    """Return daily metrics by country and currency for a date range."""
    return periods.get_summary_between(
        derived.read_mart(spark, data_dir, SUMMARY), first, last
    )


def declined_amount_over_threshold(
    spark: SparkSession, data_dir: str, threshold: float = DECLINED_THRESHOLD_USD
) -> DataFrame:
    """Return the markets whose total declined amount exceeds a USD threshold."""
    return markets.filter_by_declined_amount(
        derived.read_mart(spark, data_dir, COUNTRY), threshold
    )


def declined_threshold_crossing(
    spark: SparkSession, data_dir: str, threshold: float = DECLINED_THRESHOLD_USD
) -> DataFrame:
    """Find the date on which each country's cumulative declined amount first exceeded a USD threshold."""
    return markets.find_threshold_crossings(
        derived.read_weighted_transactions(spark, data_dir), threshold
    )


def top_countries_by_net_revenue(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top markets by net revenue."""
    return markets.top_by_net_revenue(
        derived.read_mart(spark, data_dir, COUNTRY), count
    )


def highest_chargeback_rates(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the markets with the highest chargeback rate."""
    return markets.top_by_chargeback_rate(
        derived.read_mart(spark, data_dir, COUNTRY), count
    )


def currency_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare currencies by market coverage, volume, net revenue and average rates."""
    return markets.aggregate_by_currency(derived.read_mart(spark, data_dir, COUNTRY))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gross, net and lost revenue by month, country and currency, with subtotals and a grand total."""
    return markets.rollup_revenue(derived.read_weighted_transactions(spark, data_dir))


def country_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth, share and rank of each country's monthly net revenue."""
    return markets.compute_monthly_growth(
        derived.read_weighted_transactions(spark, data_dir)
    )


def latest_accepted_transactions(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the latest accepted transactions, largest first within a day, with a chargeback label."""
    return listings.get_latest_accepted(
        *derived.read_staged_reports(spark, data_dir), count
    )


def cvv_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's acceptance rate with and without a CVV."""
    return acceptance.aggregate_by_cvv(
        derived.read_weighted_transactions(spark, data_dir)
    )


def acceptance_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, acceptance and chargebacks by weekday and hour."""
    return acceptance.aggregate_by_weekday_hour(
        derived.read_weighted_transactions(spark, data_dir)
    )


def acceptance_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate acceptance and chargebacks by amount band and CVV presence."""
    return acceptance.aggregate_by_amount_band(
        derived.read_weighted_transactions(spark, data_dir)
    )


def rolling_acceptance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's acceptance rate per day and over trailing 7-day and 30-day windows."""
    return acceptance.compute_rolling_rates(
        derived.read_weighted_transactions(spark, data_dir)
    )


def acceptance_drop_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a country's acceptance rate falls well below its recent baseline."""
    return acceptance.flag_acceptance_drops(
        derived.read_weighted_transactions(spark, data_dir)
    )


def explain_acceptance_drop(
    spark: SparkSession, data_dir: str, per_day: int = 3
) -> DataFrame:
    """Find the payment segments that best explain each daily acceptance drop."""
    return find_drop_causes(
        derived.read_weighted_transactions(spark, data_dir), per_day
    )


def acceptance_change_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's change in acceptance into country mix and within-country rate effects."""
    return acceptance.decompose_monthly_change(
        derived.read_weighted_transactions(spark, data_dir)
    )


def retry_recovery(spark: SparkSession, data_dir: str, hours: int = 168) -> DataFrame:
    """Summarize declined invoices recovered by a retry, and the time to recovery, per country."""
    return invoices.summarize_retry_outcomes(derived.payments(spark, data_dir), hours)


def double_charged_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices paid more than once, so that they can be refunded before they are disputed."""
    return invoices.find_double_charges(ACCEPTANCE.read(spark, data_dir))


def missing_chargeback_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions with no matching chargeback record."""
    return coverage.find_missing_chargeback_records(
        ACCEPTANCE.read(spark, data_dir), CHARGEBACK.read(spark, data_dir)
    )


def missing_chargeback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions with no chargeback record, relative to the total."""
    return coverage.compute_missing_share(*derived.read_staged_reports(spark, data_dir))


def chargeback_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing chargeback records by state, gateway, country and month."""
    return coverage.summarize_coverage_gaps(
        derived.read_weighted_with_coverage(spark, data_dir)
    )


def chargeback_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which most of a gateway's chargeback records are missing and need a backfill."""
    return coverage.detect_outages(derived.read_weighted_with_coverage(spark, data_dir))


def largest_chargebacks_per_country(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each country's largest charged-back transactions."""
    return listings.get_largest_chargebacks(
        derived.read_charged_back_transactions(spark, data_dir), count
    )


def daily_exchange_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a daily exchange rate table for every currency quoted in the payments."""
    rates_df = exchange_rates.compute_daily_rates(derived.payments(spark, data_dir))
    return Store(spark, output_dir).replace("daily_exchange_rates", rates_df)


def usd_conversion_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in reported USD amounts caused by rounded rates and unconverted currencies."""
    return exchange_rates.compute_conversion_gap(derived.payments(spark, data_dir))


def repair_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute USD amounts for payments without a usable rate by forward-filling the last known rate."""
    return exchange_rates.impute_missing_rates(derived.payments(spark, data_dir))


def exchange_rate_outliers(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Find payments converted at a rate far from the daily median, such as one with a shifted decimal point."""
    return exchange_rates.find_rate_outliers(
        derived.payments(spark, data_dir), tolerance
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the payment feed's lag by delivery date."""
    return feeds.summarize_delivery_lag(derived.read_payment_updates(spark, data_dir))


def chargeback_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay from payment to dispute, which shows how long a month's revenue keeps changing."""
    return feeds.compute_dispute_delays(
        *derived.read_staged_reports(spark, data_dir),
        *derived.read_staged_updates(spark, data_dir)
    )


def chargeback_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each payment's chargeback flag with its validity period (SCD Type 2)."""
    history_df = feeds.build_flag_history(
        derived.chargebacks(spark, data_dir),
        derived.chargeback_updates(spark, data_dir),
    )
    return Store(spark, output_dir).replace("chargeback_status_history", history_df)


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published days that change once updates are applied, with their old and new metrics."""
    return compute_restatements(
        *derived.read_staged_reports(spark, data_dir),
        *derived.read_staged_updates(spark, data_dir)
    )


def revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of monthly volume, chargebacks and revenue as of each delivery date."""
    return build_monthly_snapshots(
        *derived.read_staged_reports(spark, data_dir),
        *derived.read_staged_updates(spark, data_dir)
    )


def revenue_change_journal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every change to a payment's net revenue, with its date and reason."""
    journal_df = build_change_journal(
        *derived.read_staged_reports(spark, data_dir),
        *derived.read_staged_updates(spark, data_dir)
    )
    return Store(spark, output_dir).replace("revenue_change_journal", journal_df)
