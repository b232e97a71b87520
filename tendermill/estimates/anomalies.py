"""Per-country payment anomaly detection using a histogram-based outlier score (HBOS).

Each feature scores log2(mode frequency / value frequency) within the payment's country: 0 for the most
common value, about 10 for one that is a thousand times rarer. Scores are additive, so an outlier can be
attributed to individual features. A country with few payments cannot produce high scores.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.operators.joins import lookup_join
from tendermill.storage.scratch import materialize

AMOUNT_BINS_PER_DECADE = 4

_OUTPUT_COLUMNS = (
    "external_ref",
    "transaction_timestamp",
    "country",
    "currency",
    "state",
    "cvv_provided",
    "amount_usd",
)


def score_outliers(payments_df: DataFrame, review_from: float) -> DataFrame:
    """Return each payment's feature scores, total and top feature, flagging totals of at least `review_from`."""
    features = _build_features()
    value_cols = {
        f"{feature}_value": expr.cast("string") for feature, expr in features.items()
    }
    df = materialize(payments_df.select(*_OUTPUT_COLUMNS), "payments").withColumns(
        value_cols
    )
    max_count = F.max("count").over(Window.partitionBy("country", "column"))
    histograms_df = materialize(
        df.unpivot("country", list(value_cols), "column", "value")
        .groupBy("country", "column", "value")
        .count()
        .withColumn("bits", F.log2(max_count / F.col("count"))),
        "histograms",
    )
    for feature, value_col in zip(features, value_cols):
        lookup_df = histograms_df.filter(F.col("column") == value_col).select(
            "country", "value", "bits"
        )
        df = lookup_join(
            df,
            lookup_df.toDF("country", value_col, f"{feature}_score"),
            ["country", value_col],
        )

    scores = {feature: F.col(f"{feature}_score") for feature in features}
    max_score = F.greatest(*scores.values())
    total_score = reduce(add, scores.values())
    top_feature = F.coalesce(
        *(F.when(score == max_score, feature) for feature, score in scores.items())
    )
    return df.select(
        *_OUTPUT_COLUMNS,
        *scores.values(),
        total_score.alias("unusual_score"),
        F.when(max_score > 0, top_feature).alias("main_reason"),
        (total_score >= review_from).alias("needs_review"),
    )


def _build_features() -> dict[str, Column]:
    amount = F.col("amount_usd")
    amount_bin = F.floor(AMOUNT_BINS_PER_DECADE * F.log10(amount)).cast("string")
    return {
        "amount": F.when(amount > 0, amount_bin)
        .when(amount == 0, "zero")
        .when(amount < 0, "credit"),
        "currency": F.col("currency"),
        "hour": F.hour("transaction_timestamp"),
        "cvv": F.col("cvv_provided"),
    }
