"""The effect of providing a CVV on the odds of acceptance, controlling for country and payment amount.

The model is a logistic regression with a unit ridge penalty: log-odds = b * cvv + c * size + a[country],
where size is log10 of the amount in units of 10,000 USD. Newton's method converges in a few passes.
Each row has only one country, so the Hessian block for the country intercepts is diagonal. Eliminating
them leaves a 2x2 system for b and c, so the intercepts are never collected to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.models.staging import STATES
from tendermill.operators.groups import with_empty_groups
from tendermill.operators.joins import lookup_join
from tendermill.storage.scratch import materialize

UNIT_AMOUNT_USD = 10_000
MAX_ITERATIONS = 100
# The Newton decrement bounds the squared norm of the next step; the error after that step is of the same order.
TOLERANCE = 1e-8

# Per-country penalized loss, gradient (g) and Hessian (h) with respect to a, b and c.
# z is a row's log-odds and p is its predicted probability.
_COUNTRY_SUMS = (
    "count(*) AS payments",
    "max(a) AS a",
    "sum(greatest(z, 0) + log1p(exp(-abs(z))) - accepted * z) + max(a * a) / 2 AS loss",
    "sum(p - accepted) + max(a) AS g_a",
    "sum((p - accepted) * cvv) AS g_b",
    "sum((p - accepted) * size) AS g_c",
    "sum(p * (1 - p)) + 1 AS h_aa",
    "sum(p * (1 - p) * cvv) AS h_ab",
    "sum(p * (1 - p) * size) AS h_ac",
    "sum(p * (1 - p) * cvv * size) AS h_bc",
    "sum(p * (1 - p) * size * size) AS h_cc",
)
# Totals over all countries, with the intercepts eliminated (Schur complement). As cvv is 0 or 1, h_bb equals h_ab.
_REDUCED_SUMS = (
    "sum(payments) AS payments",
    "sum(loss) AS loss",
    "sum(g_a * g_a / h_aa) AS decrement",
    "sum(g_b - h_ab * g_a / h_aa) AS g_b",
    "sum(g_c - h_ac * g_a / h_aa) AS g_c",
    "sum(h_ab - h_ab * h_ab / h_aa) AS h_bb",
    "sum(h_bc - h_ab * h_ac / h_aa) AS h_bc",
    "sum(h_cc - h_ac * h_ac / h_aa) AS h_cc",
)


@dataclass(frozen=True)
class _NewtonState:
    """The coefficients, loss and Newton step at one iteration."""

    countries: DataFrame
    slopes: np.ndarray
    slope_step: np.ndarray
    payments: int
    loss: float
    decrement: float

    def moved(self, step_size: float) -> tuple[DataFrame, np.ndarray]:
        """Return the country intercepts and the slopes after a Newton step scaled by `step_size`."""
        step_b, step_c = self.slope_step.tolist()
        step_a = -(
            F.col("g_a") + F.col("h_ab") * step_b + F.col("h_ac") * step_c
        ) / F.col("h_aa")
        intercepts_df = self.countries.select(
            "country", "payments", (F.col("a") + step_size * step_a).alias("a")
        )
        return intercepts_df, self.slopes + step_size * self.slope_step


def estimate_adjusted_odds_ratios(payments_df: DataFrame) -> DataFrame:
    """Estimate acceptance odds ratios for providing a CVV, a tenfold increase in amount, and each country."""
    attempts_df = payments_df.filter(F.col("state").isin(*STATES)).select(
        "country",
        (F.col("state") == "ACCEPTED").cast("int").alias("accepted"),
        F.col("cvv_provided").cast("int").alias("cvv"),
        F.log10(F.col("amount_usd") / UNIT_AMOUNT_USD).alias("size"),
    )
    train_df = materialize(attempts_df, "attempts").filter("size IS NOT NULL")

    best = _evaluate(train_df.withColumn("a", F.lit(0.0)), np.zeros(2))
    step_size = 1.0
    for _ in range(MAX_ITERATIONS):
        intercepts_df, slopes = best.moved(step_size)
        if best.decrement < TOLERANCE:
            return _build_report(intercepts_df, slopes, best.payments)
        candidate = _evaluate(
            lookup_join(train_df, intercepts_df.drop("payments"), ["country"]), slopes
        )
        # Backtrack if the step overshoots. Allow a small tolerance, as rounding can raise the loss near the minimum.
        best, step_size = (
            (candidate, 1.0)
            if candidate.loss <= best.loss * (1 + 1e-10)
            else (best, step_size / 2)
        )
    raise ArithmeticError(
        f"The regression did not converge in {MAX_ITERATIONS} passes."
    )


def _evaluate(df: DataFrame, slopes: np.ndarray) -> _NewtonState:
    """Compute the loss and Newton step in one pass. Column `a` must hold each row's country intercept."""
    b, c = slopes.tolist()
    country_sums_df = materialize(
        df.withColumn("z", F.col("a") + b * F.col("cvv") + c * F.col("size"))
        .withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
        .groupBy("country")
        .agg(*map(F.expr, _COUNTRY_SUMS)),
        "newton",
    )
    sums = country_sums_df.selectExpr(*_REDUCED_SUMS).fillna(0).first()
    gradient = np.array([sums.g_b, sums.g_c]) + slopes
    hessian = np.array([[sums.h_bb, sums.h_bc], [sums.h_bc, sums.h_cc]]) + np.eye(2)
    step = -np.linalg.solve(hessian, gradient)
    loss = sums.loss + slopes @ slopes / 2
    return _NewtonState(
        country_sums_df,
        slopes,
        step,
        sums.payments,
        loss,
        sums.decrement - gradient @ step,
    )


def _build_report(
    intercepts_df: DataFrame, slopes: np.ndarray, payment_count: int
) -> DataFrame:
    cvv_odds, amount_odds = map(math.exp, slopes)
    term = F.col("term")
    odds_ratio = (
        F.when(term == "cvv", cvv_odds)
        .when(term == "amount", amount_odds)
        .otherwise(F.exp("a"))
    )
    return (
        with_empty_groups(
            intercepts_df.withColumn("term", F.lit("country")),
            "term",
            ["cvv", "amount"],
        )
        .fillna(payment_count, ["payments"])
        .select(term, "country", "payments", odds_ratio.alias("odds_ratio"))
    )
