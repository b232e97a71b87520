"""Declarative data quality tests. Tests are evaluated together, so each model column is scanned at most once."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.models.marts import COUNTRY, DAILY, SUMMARY
from tendermill.models.staging import STAGED_CHARGEBACKS, STAGED_PAYMENTS, STATES
from tendermill.models.transactions import TRANSACTIONS
from tendermill.operators.groups import with_empty_groups
from tendermill.operators.joins import REFERENCE_KEY
from tendermill.quality.references import count_rows_per_reference

logger = logging.getLogger(__name__)

# Name of the temporary view that holds the latest test results.
TEST_RESULTS = "data_test_results"


@dataclass(frozen=True)
class DataTest:
    """A column-level test. A value fails if it matches `suspect` and occurs in more than `allowed_rows` rows.

    Failures are counted per distinct value, or per row if `counts_rows` is set.
    """

    model: str
    column: str
    name: str
    suspect: Callable[[Column], Column]
    allowed_rows: int = 0
    counts_rows: bool = False


def unique(model: str, column: str) -> DataTest:
    """Build a test that the column has no duplicate values. Nulls pass."""
    return DataTest(model, column, "unique", F.isnotnull, allowed_rows=1)


def not_null(model: str, column: str) -> DataTest:
    """Build a test that the column has no nulls. Empty strings pass."""
    return DataTest(model, column, "not_null", F.isnull, counts_rows=True)


def accepted_values(model: str, column: str, values: Sequence[str]) -> DataTest:
    """Build a test that the column contains only the given values. Nulls pass."""
    return DataTest(
        model, column, "accepted_values", lambda value: ~value.isin(*values)
    )


def accepted_range(
    model: str, column: str, min_value: float, max_value: float
) -> DataTest:
    """Build a test that all values fall within an inclusive range. Nulls pass."""
    return DataTest(
        model,
        column,
        "accepted_range",
        lambda value: ~value.between(min_value, max_value),
        counts_rows=True,
    )


DECLARED_TESTS = (
    unique(STAGED_PAYMENTS, "external_ref"),
    not_null(STAGED_PAYMENTS, "external_ref"),
    not_null(STAGED_PAYMENTS, "transaction_timestamp"),
    not_null(STAGED_PAYMENTS, "amount_usd"),
    accepted_values(STAGED_PAYMENTS, "state", STATES),
    unique(STAGED_CHARGEBACKS, "external_ref"),
    not_null(STAGED_CHARGEBACKS, "external_ref"),
    unique(TRANSACTIONS, "external_ref"),
    not_null(TRANSACTIONS, "external_ref"),
    not_null(SUMMARY, "transaction_date"),
    accepted_range(SUMMARY, "acceptance_rate_pct", 0, 100),
    not_null(COUNTRY, "country"),
    accepted_range(COUNTRY, "acceptance_rate_pct", 0, 100),
    unique(DAILY, "transaction_date"),
    not_null(DAILY, "transaction_date"),
)


def run_tests(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest] = DECLARED_TESTS
) -> DataFrame:
    """Return one row per test, in order, with its `failures` count and `passed` flag.

    If `models` includes both staged reports, tests on transaction references do not need the transactions model.
    """
    counts_rows = _value_for_test([test.counts_rows for test in tests])
    failures = F.when(counts_rows, F.zeroifnull("offending_rows")).otherwise(
        F.col("offending_values")
    )
    return (
        with_empty_groups(_find_violations(models, tests), "test_no", range(len(tests)))
        .groupBy("test_no")
        .agg(
            F.sum("row_count").alias("offending_rows"),
            F.count("row_count").alias("offending_values"),
        )
        .coalesce(1)
        .sortWithinPartitions("test_no")
        .select(
            *_test_label_columns(tests),
            failures.alias("failures"),
            (failures == 0).alias("passed"),
        )
    )


def offending_values(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest] = DECLARED_TESTS
) -> DataFrame:
    """Return one row per test and failing value, with that value's row count."""
    return _find_violations(models, tests).select(
        *_test_label_columns(tests), "value", "row_count"
    )


def log_test_results(results: DataFrame) -> bool:
    """Log the failed tests in the output of `run_tests` and return whether all tests passed."""
    outcomes = results.collect()
    failed = [outcome for outcome in outcomes if not outcome.passed]
    for outcome in failed:
        logger.info(
            "%s.%s is failing %s (%d).",
            outcome.model,
            outcome.column_name,
            outcome.test,
            outcome.failures,
        )
    logger.log(
        logging.WARNING if failed else logging.INFO,
        "%d of %d data tests failed.",
        len(failed),
        len(outcomes),
    )
    return not failed


def last_test_status(spark: SparkSession) -> bool | None:
    """Return whether the session's latest test run passed, or None if no tests have run."""
    return (
        spark.table(TEST_RESULTS).filter("NOT passed").isEmpty()
        if spark.catalog.tableExists(TEST_RESULTS)
        else None
    )


def _find_violations(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Return each failing `value` as a string, with its `row_count` and the test's index in `test_no`."""
    pending_tests = dict(enumerate(tests))
    candidate_counts = []
    if {STAGED_PAYMENTS, STAGED_CHARGEBACKS} <= models.keys():
        counts = _row_counts_by_reference(
            models[STAGED_PAYMENTS], models[STAGED_CHARGEBACKS]
        )
        indices = [
            i
            for i, test in pending_tests.items()
            if test.column == REFERENCE_KEY and test.model in counts.columns
        ]
        if checks := [
            _candidate_violation(
                index, pending_tests.pop(index), F.col(tests[index].model)
            )
            for index in indices
        ]:
            candidate_counts.append(_explode_candidate_violations(counts, checks))

    checks_by_model: dict[str, list[Column]] = {}
    for index, test in pending_tests.items():
        checks_by_model.setdefault(test.model, []).append(
            _candidate_violation(index, test, F.lit(1))
        )
    if checks_by_model:
        candidates = reduce(
            DataFrame.union,
            (
                _explode_candidate_violations(models[name], checks)
                for name, checks in checks_by_model.items()
            ),
        )
        candidate_counts.append(
            candidates.groupBy("test_no", "value").agg(F.count("*").alias("row_count"))
        )
    allowed_rows = _value_for_test([test.allowed_rows for test in tests])
    return reduce(DataFrame.union, candidate_counts).filter(
        F.col("row_count") > allowed_rows
    )


def _row_counts_by_reference(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Count rows per reference in the three views, with one column per view. Uses one shuffle and no join."""
    records_per_payment = F.when(F.isnull(REFERENCE_KEY), 1).otherwise(
        F.greatest("chargeback_rows", F.lit(1))
    )
    return count_rows_per_reference(payments, chargebacks).select(
        REFERENCE_KEY,
        F.col("acceptance_rows").alias(STAGED_PAYMENTS),
        F.col("chargeback_rows").alias(STAGED_CHARGEBACKS),
        (F.col("acceptance_rows") * records_per_payment).alias(TRANSACTIONS),
    )


def _candidate_violation(test_index: int, test: DataTest, row_count: Column) -> Column:
    """Build a candidate violation struct that is null unless the value matches the test's predicate."""
    value = F.col(test.column)
    violation = F.struct(
        F.lit(test_index).alias("test_no"),
        value.cast("string").alias("value"),
        row_count.alias("row_count"),
    )
    return F.when(test.suspect(value), violation)


def _explode_candidate_violations(df: DataFrame, checks: Sequence[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*checks))).filter("test_no IS NOT NULL")


def _test_label_columns(tests: Sequence[DataTest]) -> list[Column]:
    return [
        _value_for_test([test.model for test in tests]).alias("model"),
        _value_for_test([test.column for test in tests]).alias("column_name"),
        _value_for_test([test.name for test in tests]).alias("test"),
    ]


def _value_for_test(values: list) -> Column:
    """Select the element of `values` at the row's `test_no` index."""
    return F.get(F.lit(values), "test_no")
