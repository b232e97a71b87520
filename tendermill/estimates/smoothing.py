"""Empirical Bayes shrinkage of per-market chargeback rates toward a shared prior mean.

Each market's chargeback count is modelled as a draw from one beta-binomial distribution, parameterised
by a mean and a concentration (the prior's effective sample size, in payments).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.measures import count_where, percent, row_count
from tendermill.models.marts import MARKET_KEYS
from tendermill.storage.scratch import materialize

MEAN_RANGE = (0.000001, 0.999999)
STRENGTH_RANGE = (1.0, 10_000.0)

_STRENGTH_GRID_SIZE = 25
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def compute_smoothed_rates(weighted_payments: DataFrame) -> DataFrame:
    """Compute raw and smoothed chargeback rates per market, over accepted payments with a chargeback record."""
    markets = materialize(
        weighted_payments.filter("is_accepted AND NOT is_missing_chargeback_data")
        .groupBy(*MARKET_KEYS)
        .agg(
            row_count().alias("accepted"),
            count_where("is_chargeback").alias("chargebacks"),
        ),
        "markets",
    )
    mean, concentration = fit_prior(markets)
    return markets.withColumns(
        {
            "raw_rate_pct": percent("chargebacks", "accepted"),
            "prior_rate_pct": F.lit(100 * mean),
            "smoothed_rate_pct": percent(
                F.col("chargebacks") + mean * concentration,
                F.col("accepted") + concentration,
            ),
        }
    )


def fit_prior(markets: DataFrame) -> tuple[float, float]:
    """Fit the prior mean and concentration to the `chargebacks` and `accepted` counts by maximum likelihood.

    The likelihood depends only on the histograms of chargeback, non-chargeback and total payment
    counts. Counts that sum to N have at most sqrt(2 N) + 1 distinct values, which bounds the data
    collected to the driver regardless of the number of markets.
    """
    frequencies = (
        markets.selectExpr(
            "posexplode(array(chargebacks, accepted - chargebacks, accepted)) AS (kind, value)"
        )
        .groupBy("kind", "value")
        .count()
    )
    table = np.array(frequencies.collect(), dtype=float).reshape(-1, 3)
    chargebacks, non_chargebacks, totals = (
        _CountHistogram(*table[table[:, 0] == kind, 1:].T) for kind in range(3)
    )

    def fit_mean(concentration: float) -> float:
        def mean_gradient(mean: float) -> float:
            return chargebacks.slope(mean * concentration) - non_chargebacks.slope(
                (1 - mean) * concentration
            )

        return _find_root(mean_gradient, *MEAN_RANGE)

    def concentration_gradient(concentration: float) -> float:
        alpha = fit_mean(concentration) * concentration
        beta = concentration - alpha
        return (
            alpha * chargebacks.slope(alpha) + beta * non_chargebacks.slope(beta)
        ) / concentration - totals.slope(concentration)

    def log_likelihood(concentration: float) -> float:
        alpha = fit_mean(concentration) * concentration
        return (
            chargebacks.log_rising(alpha)
            + non_chargebacks.log_rising(concentration - alpha)
            - totals.log_rising(concentration)
        )

    # The log-likelihood is concave in the mean, but may have several local maxima in the concentration.
    gradients = {
        concentration: concentration_gradient(concentration)
        for concentration in np.geomspace(*STRENGTH_RANGE, _STRENGTH_GRID_SIZE)
    }
    local_maxima = [
        _find_root(concentration_gradient, low, high)
        for low, high in pairwise(gradients)
        if gradients[low] > 0 >= gradients[high]
    ]
    concentration = max([*STRENGTH_RANGE, *local_maxima], key=log_likelihood)
    return fit_mean(concentration), concentration


@dataclass(frozen=True)
class _CountHistogram:
    """Distinct count values and the number of markets with each value."""

    values: np.ndarray
    markets: np.ndarray

    def log_rising(self, x: float) -> float:
        """Sum the log rising factorial, ln(x (x + 1) ... (x + count - 1)), over all markets."""
        return float(self.markets @ (_log_gamma(x + self.values) - math.lgamma(x)))

    def slope(self, x: float) -> float:
        """Return the derivative of `log_rising` at `x`."""
        return float(self.markets @ (_digamma(x + self.values) - _digamma(x)))


def _digamma(x: np.ndarray | float) -> np.ndarray | float:
    """Approximate digamma using its asymptotic series at x + 10 and the recurrence relation back to x."""
    y = x + 10
    t = 1 / (y * y)
    series = (
        np.log(y)
        - 0.5 / y
        - t * (1 / 12 - t * (1 / 120 - t * (1 / 252 - t * (1 / 240 - t / 132))))
    )
    return series - sum(1 / (x + step) for step in range(10))


def _find_root(function: Callable[[float], float], low: float, high: float) -> float:
    """Bisect for a decreasing function's root between positive bounds; return the nearest bound if it lies outside."""
    while high > low * (1 + 1e-12):
        midpoint = math.sqrt(low * high)
        low, high = (midpoint, high) if function(midpoint) > 0 else (low, midpoint)
    return float(low)
