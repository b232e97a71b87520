"""A top-down forecast of each country's daily transactions.

Most countries have too few daily payments to show a pattern, so seasonality is fitted on the pooled
data: a Poisson regression of the daily total on trend, weekday and turn-of-month features. The full
history is used, with exponentially decaying weights. The forecast total is then allocated to
countries by their recent share of volume.
"""

import calendar
import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.measures import row_count
from tendermill.operators.groups import aggregate_dated_rows
from tendermill.operators.joins import lookup_join
from tendermill.storage.scratch import materialize

BASELINE_DAYS = 28
# Half-lives of the decay weights for the seasonality model and for country shares.
CALENDAR_HALF_LIFE_DAYS = 365
SHARE_HALF_LIFE_DAYS = 60
# The trend is roughly linear over this many days and saturates for older dates.
TREND_DAYS = 730
# Downweight days more than this many robust standard deviations from the fit, such as a sales event.
OUTLIER_DEVIATIONS = 2.5

_FIT_ITERATIONS = 50


def backtest(weighted_df: DataFrame, horizon: int) -> DataFrame:
    """Forecast the last `horizon` days from earlier data, alongside the actuals and a flat baseline."""
    keys = ["country", "transaction_date"]
    volumes_df = materialize(
        aggregate_dated_rows(weighted_df, keys, row_count().alias("actual")), "volumes"
    )
    totals = dict(volumes_df.groupBy("transaction_date").sum("actual").collect())

    start = max(totals, default=date.today()) - timedelta(horizon - 1)
    history_days = (start - min(totals, default=start)).days
    history = {
        day: totals.get(day, 0)
        for day in (start - timedelta(age) for age in range(1, history_days + 1))
    }
    forecast = forecast_totals(
        history, [start + timedelta(offset) for offset in range(horizon)]
    )
    decayed_total = sum(
        count * 0.5 ** ((start - day).days / SHARE_HALF_LIFE_DAYS)
        for day, count in history.items()
    )

    country_days_df = (
        _compute_recent_volumes(volumes_df, start)
        .select("*", F.posexplode(F.lit(forecast)).alias("ahead", "total"))
        .withColumn("transaction_date", F.date_add(F.lit(start), "ahead"))
    )
    return lookup_join(country_days_df, volumes_df, keys).select(
        *keys,
        F.zeroifnull("actual").alias("actual_transactions"),
        "baseline_transactions",
        (F.col("total") * F.col("faded") / (decayed_total or 1.0)).alias(
            "forecast_transactions"
        ),
    )


def _compute_recent_volumes(volumes_df: DataFrame, start: date) -> DataFrame:
    """Return the flat baseline and exponentially decayed volume (`faded`) per country with rows before `start`."""
    actual = F.col("actual")
    age = F.datediff(F.lit(start), "transaction_date")
    recent_volume = F.when(age <= BASELINE_DAYS, actual).otherwise(0)
    decayed_volume = actual * F.pow(0.5, age / SHARE_HALF_LIFE_DAYS)
    return (
        volumes_df.filter(age > 0)
        .groupBy("country")
        .agg(
            (F.sum(recent_volume) / BASELINE_DAYS).alias("baseline_transactions"),
            F.sum(decayed_volume).alias("faded"),
        )
    )


def forecast_totals(history: Mapping[date, int], dates: Sequence[date]) -> list[float]:
    """Forecast the total for each of `dates` from the totals of the consecutive days just before them."""
    observed = np.array(list(history.values()), dtype=float)
    if not observed.any():
        return [0.0] * len(dates)
    x_train, x_future = (
        np.array([_calendar_features(day, dates[0]) for day in period])
        for period in (history, dates)
    )
    recency_weights = 0.5 ** (
        np.array([(dates[0] - day).days for day in history]) / CALENDAR_HALF_LIFE_DAYS
    )

    # A weak ridge penalty on all but the intercept stabilizes coefficients with little supporting data. The trend
    # penalty scales with volume, so that a few high-volume days are not mistaken for a trend.
    ridge = np.diag(
        [0.0, 2.0 + 0.05 * observed.mean()] + [2.0] * (x_train.shape[1] - 2)
    )
    coefficients = np.zeros(x_train.shape[1])
    coefficients[0] = np.log(observed.mean())
    for _ in range(_FIT_ITERATIONS):
        fitted = np.exp(x_train @ coefficients)
        abs_residuals = np.abs(observed - fitted) / np.sqrt(fitted)
        outlier_threshold = OUTLIER_DEVIATIONS * max(
            1.0, 1.4826 * np.median(abs_residuals)
        )
        weights = (
            recency_weights
            * outlier_threshold
            / np.maximum(abs_residuals, outlier_threshold)
        )
        gradient = x_train.T @ (weights * (observed - fitted)) - ridge @ coefficients
        step = np.linalg.solve(
            (x_train.T * weights * fitted) @ x_train + ridge, gradient
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return np.exp(x_future @ coefficients).tolist()


def _calendar_features(day: date, origin: date) -> list[float]:
    days_left_in_month = calendar.monthrange(day.year, day.month)[1] - day.day
    return [
        1.0,
        math.tanh((day - origin).days / TREND_DAYS) * TREND_DAYS / 365,
        *(day.weekday() == weekday for weekday in range(7)),
        *(days_left_in_month == offset for offset in range(3)),
        day.day == 1,
    ]
