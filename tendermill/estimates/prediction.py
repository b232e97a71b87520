"""Acceptance and chargeback probability models, trained on historical payments.

Both use ridge logistic regression on features available at payment time. The features have low enough
cardinality for Spark to pre-aggregate label counts per feature combination. The optimizer then iterates
over those weighted rows, whose number is bounded regardless of input size.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.measures import count_where, row_count
from tendermill.models.staging import STATES
from tendermill.operators.repeats import repeat_rows
from tendermill.storage.scratch import materialize, create_scratch_folder

# Prior precision of each coefficient. Shrinks the effects of rare categories toward zero.
RIDGE_PENALTY = 10.0
# Probabilities are clipped to [MARGIN, 1 - MARGIN].
MARGIN = 1e-6

# Feature hashing needs no vocabulary, so a category unseen in training has no effect.
_NUM_HASH_FEATURES = 2**14
_INPUT_COLUMNS = (
    "external_ref",
    "transaction_timestamp",
    "country",
    "currency",
    "source",
    "cvv_provided",
    "amount_usd",
)


def predict_acceptance_probabilities(payments_df: DataFrame, days: int) -> DataFrame:
    """Score attempts in the last `days` days with a model trained on earlier ones, keeping the actual outcome."""
    state = F.col("state")
    attempts_df = _filter_timestamped(
        payments_df.filter(state.isin(*STATES)).select(
            *_INPUT_COLUMNS, (state == "ACCEPTED").alias("is_accepted")
        )
    )
    is_recent = _in_last_days(attempts_df, days)
    train_df = attempts_df.filter(~is_recent).withColumn("copies", F.lit(1))
    return with_predicted_probability(
        attempts_df.filter(is_recent), train_df, "is_accepted"
    ).select(
        "external_ref",
        "transaction_timestamp",
        "is_accepted",
        F.col("chance").alias("accept_probability"),
    )


def predict_chargeback_risks(
    weighted_with_coverage_df: DataFrame, days: int
) -> DataFrame:
    """Predict chargeback probability and expected loss for accepted payments that are recent or unlabeled.

    Training uses only older payments with a chargeback record, so a missing record is never a negative label.
    """
    accepted_df = _filter_timestamped(
        weighted_with_coverage_df.filter("is_accepted").select(
            *_INPUT_COLUMNS, "raw_is_chargeback", "copies"
        )
    )
    needs_scoring = _in_last_days(accepted_df, days) | F.isnull("raw_is_chargeback")
    return with_predicted_probability(
        repeat_rows(accepted_df.filter(needs_scoring)),
        accepted_df.filter(~needs_scoring),
        "raw_is_chargeback",
    ).select(
        "external_ref",
        "transaction_timestamp",
        "amount_usd",
        "raw_is_chargeback",
        F.col("chance").alias("chargeback_probability"),
        (F.col("chance") * F.col("amount_usd")).alias("expected_loss_usd"),
    )


def with_predicted_probability(
    df: DataFrame, train_df: DataFrame, label_col: str
) -> DataFrame:
    """Fit on the weighted `train_df` and add the probability that `label_col` is true to `df` as `chance`."""
    features = _build_features()
    counts_df = materialize(
        train_df.withColumns(features)
        .groupBy(*features, F.col(label_col).cast("double").alias("label"))
        .agg(row_count().alias("copies")),
        "training",
    )
    total, positives = (
        counts_df.agg(row_count(), count_where(F.col("label") == 1)).fillna(0).first()
    )
    if positives in (0, total):
        # A classifier needs both classes, so fall back to Laplace's rule of succession.
        return df.withColumn(
            "chance", _clip_probability(F.lit((positives + 1) / (total + 2)))
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    scored_df = _fit(hasher.transform(counts_df), total).transform(
        hasher.transform(df.withColumns(features))
    )
    return scored_df.select(
        *df.columns,
        _clip_probability(vector_to_array("probability")[1]).alias("chance"),
    )


def _build_features() -> dict[str, Column]:
    # log10 of the amount relative to 10,000 USD, rounded to the nearest third.
    log_amount = F.rint(3 * F.log10(F.col("amount_usd") / 10_000)) / 3
    return {
        "country": F.col("country"),
        "currency": F.col("currency"),
        "market": F.concat("country", F.lit("/"), "currency"),
        "source": F.col("source"),
        "cvv_provided": F.col("cvv_provided"),
        "hour": F.hour("transaction_timestamp").cast("string"),
        "has_size": log_amount.isNotNull(),
        "size": F.zeroifnull(log_amount),
    }


def _fit(train_df: DataFrame, total_weight: int) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        weightCol="copies",
        regParam=RIDGE_PENALTY / total_weight,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    # Save and reload so the model's training data and session references are not serialized with every task.
    path = f"{create_scratch_folder(train_df.sparkSession, 'model')}/regression"
    estimator.fit(train_df).save(path)
    return LogisticRegressionModel.load(path)


def _clip_probability(probability: Column) -> Column:
    return F.least(F.greatest(probability, F.lit(MARGIN)), F.lit(1 - MARGIN))


def _filter_timestamped(df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp, materializing first so the input is parsed once for training and scoring."""
    return materialize(df, "payments").filter("transaction_timestamp IS NOT NULL")


def _in_last_days(df: DataFrame, days: int) -> Column:
    """Return a predicate matching the last `days` calendar days in `df`."""
    date_col = F.col("transaction_timestamp").cast("date")
    (max_date,) = df.agg(F.max(date_col)).first()
    return date_col > F.date_sub(F.lit(max_date), days)
