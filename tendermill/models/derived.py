"""Models derived on demand from a data directory, without being published.

Payments are evaluated lazily, so downstream queries read and parse only the columns they use.
"""

from pyspark.sql import DataFrame, SparkSession

from tendermill.models import marts, staging, transactions
from tendermill.operators.joins import REFERENCE_KEY, size_aware_lookup_join
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK, MESSAGE_COLUMNS
from tendermill.storage.scratch import materialize
from tendermill.storage.store import Store


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the acceptance report."""
    return staging.stage_payments(ACCEPTANCE.read(spark, data_dir))


def chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the chargeback report."""
    return staging.stage_chargebacks(CHARGEBACK.read(spark, data_dir))


def read_staged_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the staged reports as (payments, chargebacks)."""
    return payments(spark, data_dir), chargebacks(spark, data_dir)


def read_payment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the payment feed messages, including duplicates."""
    return staging.stage_payments(
        ACCEPTANCE.read_updates(spark, data_dir), keep=MESSAGE_COLUMNS
    )


def chargeback_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the chargeback feed messages, including duplicates."""
    return staging.stage_chargebacks(
        CHARGEBACK.read_updates(spark, data_dir), keep=MESSAGE_COLUMNS
    )


def read_staged_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the staged feeds as (payment updates, chargeback updates)."""
    return read_payment_updates(spark, data_dir), chargeback_updates(spark, data_dir)


def read_weighted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted transactions for metrics that do not check for missing chargeback records."""
    return transactions.weighted_transactions(*read_staged_reports(spark, data_dir))


def read_weighted_with_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted transactions with all columns, including chargeback record coverage."""
    return transactions.weighted_with_coverage(*read_staged_reports(spark, data_dir))


def read_charged_back_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted transactions that were charged back, parsing only this small subset of payments."""
    dispute_counts = transactions.count_chargeback_records(
        chargebacks(spark, data_dir).filter("is_chargeback")
    )
    disputed_payments = size_aware_lookup_join(
        ACCEPTANCE.read(spark, data_dir), dispute_counts, [REFERENCE_KEY], "inner"
    )
    return transactions.weight_transactions(
        staging.stage_payments(disputed_payments, keep=("records", "disputes"))
    )


def read_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return one of the three marts. If `data_dir` is a built warehouse, read the stored mart and skip the reports."""
    snapshot = Store(spark, f"{data_dir}/{marts.MARTS_FOLDER}").snapshot()
    if name in snapshot.tables:
        return snapshot.read(name)
    return marts.MARTS[name](
        marts.transaction_measures(read_weighted_transactions(spark, data_dir))
    )


def load_testable_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the staged reports and marts by name. Marts that are not stored share one eagerly computed aggregation."""
    snapshot = Store(spark, f"{data_dir}/{marts.MARTS_FOLDER}").snapshot()
    models = dict(
        zip(
            (staging.STAGED_PAYMENTS, staging.STAGED_CHARGEBACKS),
            read_staged_reports(spark, data_dir),
        )
    )
    models |= {
        name: snapshot.read(name) for name in marts.MARTS if name in snapshot.tables
    }
    if missing_marts := marts.MARTS.keys() - models.keys():
        daily_aggregates = materialize(
            marts.aggregate_by_market_day(read_weighted_transactions(spark, data_dir)),
            "tallies",
        )
        models |= {name: marts.MARTS[name](daily_aggregates) for name in missing_marts}
    return models
