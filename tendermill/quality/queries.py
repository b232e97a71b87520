"""Entry points for running data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.models import derived, staging
from tendermill.quality import data_tests, profile, references, rules
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK, REPORTS
from tendermill.storage.scratch import materialize
from tendermill.storage.store import Store


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared tests on the six models and return the failure count for each test.

    Marts persisted in the data directory are tested as stored. The overall status is logged, is available from
    `data_tests.last_test_status`, and determines the CLI exit code.
    """
    results = materialize(
        data_tests.run_tests(derived.load_testable_models(spark, data_dir)),
        "test-results",
    )
    results.createOrReplaceTempView(data_tests.TEST_RESULTS)
    data_tests.log_test_results(results)
    return results


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing values for each declared test so they can be traced and fixed."""
    return data_tests.offending_values(derived.load_testable_models(spark, data_dir))


def unreadable_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamps, amounts and rates that staging parses to null, excluding values already missing."""
    return staging.count_unparseable_values(ACCEPTANCE.read(spark, data_dir))


def quarantine_bad_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split payments into clean and quarantine tables using the staging tests, and return the quarantined rows."""
    store = Store(spark, output_dir)
    with store.update() as txn:
        rules.quarantine_invalid_payments(txn, ACCEPTANCE.read(spark, data_dir))
    return store.read(rules.QUARANTINE)


def chargebacks_on_unaccepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that violate the rule that only accepted payments can be charged back."""
    return rules.find_unaccepted_chargebacks(
        derived.read_charged_back_transactions(spark, data_dir)
    )


def net_revenue_above_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that violate the rule that net revenue must not exceed gross revenue."""
    return rules.find_net_above_gross(
        derived.read_charged_back_transactions(spark, data_dir)
    )


def exchange_rate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment exchange rate issues per currency."""
    return rules.count_exchange_rate_issues(derived.payments(spark, data_dir))


def duplicate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate references in each report, distinguishing exact duplicates from conflicting rows."""
    return DataFrame.union(
        *(
            references.summarise_duplicates(report.read(spark, data_dir), report)
            for report in REPORTS
        )
    )


def reference_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise join key overlap between the two reports, in both directions."""
    return references.summarise_overlap(
        ACCEPTANCE.read(spark, data_dir), CHARGEBACK.read(spark, data_dir)
    )


def orphan_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chargebacks that the models drop because no payment matches, with a suggested match if available."""
    return references.find_orphan_chargebacks(
        ACCEPTANCE.read(spark, data_dir), derived.chargebacks(spark, data_dir)
    )


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate report rows inflate each country's transaction count and net revenue."""
    return references.measure_duplicate_impact(
        ACCEPTANCE.read(spark, data_dir), CHARGEBACK.read(spark, data_dir)
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, cardinality, length and unparseable values for every column in both reports."""
    return DataFrame.union(
        *(
            profile.profile_columns(report.read(spark, data_dir), report)
            for report in REPORTS
        )
    )


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the states, countries, currencies, gateways and raw flags in both reports."""
    return DataFrame.union(
        *(
            profile.value_counts(report.read(spark, data_dir), report)
            for report in REPORTS
        )
    )
