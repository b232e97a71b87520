"""Statistical estimation queries, each run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.estimates import (
    anomalies,
    cvv_effect,
    forecast,
    prediction,
    sampling,
    sketches,
    smoothing,
)
from tendermill.models import derived


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount percentiles per country, since a few very large payments skew the mean."""
    return sketches.estimate_amount_percentiles(derived.payments(spark, data_dir))


def approx_distinct_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payments and invoices per month and overall, as a cheap check on a very large report."""
    return sketches.estimate_distinct_counts(derived.payments(spark, data_dir))


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    one_in: int = 100,
    at_least: int = 5,
) -> DataFrame:
    """Draw a reproducible, weighted sample of payments, stratified by country and state."""
    return sampling.stratified_sample(
        derived.payments(spark, data_dir), seed, one_in, at_least
    )


def cvv_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of providing a CVV on the odds of acceptance, adjusted for country and payment size."""
    return cvv_effect.estimate_adjusted_odds_ratios(derived.payments(spark, data_dir))


def smoothed_chargeback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed chargeback rates that are comparable across small and large markets."""
    return smoothing.compute_smoothed_rates(
        derived.read_weighted_with_coverage(spark, data_dir)
    )


def predict_acceptance(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Predict the acceptance probability of the latest attempts, training on all earlier ones."""
    return prediction.predict_acceptance_probabilities(
        derived.payments(spark, data_dir), days
    )


def score_chargeback_risk(
    spark: SparkSession, data_dir: str, days: int = 60
) -> DataFrame:
    """Score chargeback risk and expected loss for accepted payments that are recent or have no chargeback record."""
    return prediction.predict_chargeback_risks(
        derived.read_weighted_with_coverage(spark, data_dir), days
    )


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Backtest each country's daily transaction forecast against actuals for the latest days."""
    return forecast.backtest(derived.read_weighted_transactions(spark, data_dir), days)


def unusual_payments(
    spark: SparkSession, data_dir: str, review_from: float = 10.0
) -> DataFrame:
    """Score each payment by how anomalous its amount, currency, hour and CVV use are for its country."""
    return anomalies.score_outliers(derived.payments(spark, data_dir), review_from)
