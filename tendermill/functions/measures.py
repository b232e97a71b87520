"""Ratios and weighted aggregates. The `copies` column holds the number of identical rows each row represents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each amount band to its exclusive upper bound in USD.
AMOUNT_BANDS = {
    "under_100": 100,
    "under_1k": 1_000,
    "under_10k": 10_000,
    "under_100k": 100_000,
    "under_1m": 1_000_000,
}

_HALF_CENT = 0.005


def row_count() -> Column:
    """Return the weighted row count."""
    return F.sum("copies")


def count_where(condition: Column | str) -> Column:
    """Return the weighted count of rows matching `condition`, which may be the name of a boolean column."""
    return F.sum(F.when(_to_column(condition), F.col("copies")).otherwise(0))


def total(column: str, where: Column | str | None = None) -> Column:
    """Return the weighted sum of a column's non-null values in rows matching `where`, or 0 if there are none."""
    weighted_value = F.col(column) * F.col("copies")
    return F.zeroifnull(
        F.sum(
            weighted_value
            if where is None
            else F.when(_to_column(where), weighted_value)
        )
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    return F.try_divide(_to_column(numerator) * 100.0, denominator)


def binomial_z(successes: str, trials: str, probability: str) -> Column:
    """Return the binomial z-score of `successes` in `trials`, or null if `probability` is 0 or 1."""
    expected = F.col(trials) * F.col(probability)
    return F.try_divide(
        F.col(successes) - expected, F.sqrt(expected * (1 - F.col(probability)))
    )


def amount_band(amount_usd: str) -> Column:
    """Assign a USD amount to a band based on its value rounded half up to cents."""
    amount = F.col(amount_usd)
    band = F.when(amount.isNull(), "unknown").when(amount < _HALF_CENT, "not_positive")
    for name, upper_bound in AMOUNT_BANDS.items():
        band = band.when(amount < upper_bound - _HALF_CENT, name)
    return band.otherwise("1m_or_more")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
