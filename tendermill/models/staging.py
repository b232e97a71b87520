"""Staging models: cast and rename the raw report columns, preserving every row and avoiding a shuffle.

Each model is a sequence of projections. The same projections are applied to a DataFrame or stream, and
nested as subqueries in the SQL for a catalog view.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tendermill.functions import rates, readings
from tendermill.models import conversion
from tendermill.operators.groups import sum_columns

STAGED_PAYMENTS = "stage_acceptance"
STAGED_CHARGEBACKS = "stage_chargeback"

# Payment states documented by the processor.
STATES = ("ACCEPTED", "DECLINED")

_TYPED_PAYMENT_COLUMNS = (
    "external_ref",
    f"{readings.parse_boolean('status')} AS is_active",
    "source",
    "ref",
    f"{readings.parse_local_timestamp('date_time')} AS transaction_timestamp",
    "state",
    f"{readings.parse_boolean('cvv_provided')} AS cvv_provided",
    f"{readings.parse_amount('amount')} AS amount",
    "country",
    "currency",
    "rates AS exchange_rates",
)
_CALENDAR_COLUMNS = (
    "*",
    "date(transaction_timestamp) AS transaction_date",
    "bigint(year(transaction_timestamp)) AS transaction_year",
    "bigint(month(transaction_timestamp)) AS transaction_month",
    "dayofweek(transaction_timestamp) - 1L AS transaction_day_of_week",
)
_TYPED_CHARGEBACK_COLUMNS = (
    "external_ref",
    f"{readings.parse_boolean('status')} AS is_active",
    "source",
    f"{readings.parse_boolean('chargeback')} AS is_chargeback",
)

# Raw column -> SQL condition that is true when its value is present but cannot be parsed.
_UNPARSEABLE_CONDITIONS = {
    "date_time": f"date_time IS NOT NULL AND {readings.parse_local_timestamp('date_time')} IS NULL",
    "amount": f"amount IS NOT NULL AND {readings.parse_amount('amount')} IS NULL",
    "rates": rates.has_invalid_rate("rates"),
}
_FAIL_ON_UNPARSEABLE = " AND ".join(
    f"if({condition}, raise_error(printf('Unreadable {column} in payment %s: %s', external_ref, {column})), true)"
    for column, condition in _UNPARSEABLE_CONDITIONS.items()
)


class UnparseableValuesError(ValueError):
    """Raised when a strict run finds unparseable values. `counts` is the row from `count_unparseable_values`."""

    def __init__(self, counts: Row):
        super().__init__(
            f"The acceptance report has unreadable values: {counts.asDict()}"
        )
        self.counts = counts


def stage_payments(
    report: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Parse the acceptance report's flags, timestamps, amounts and five exchange rates, and add the USD amount.

    Weekdays are numbered from Sunday = 0. Columns in `keep` are passed through as the leading columns. An
    unparseable value becomes null or, if `strict`, fails the query with an error that identifies the payment.
    """
    if strict:
        report = report.filter(_FAIL_ON_UNPARSEABLE)
    return conversion.with_usd_conversion(
        report.selectExpr(*keep, *_TYPED_PAYMENT_COLUMNS).selectExpr(*_CALENDAR_COLUMNS)
    )


def stage_chargebacks(report: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the chargeback report into typed columns. Neither flag is ever null."""
    return report.selectExpr(*keep, *_TYPED_CHARGEBACK_COLUMNS)


def payments_sql(table: str) -> str:
    """Return the SQL equivalent of `stage_payments` for the given table."""
    query = f"SELECT {', '.join(_TYPED_PAYMENT_COLUMNS)} FROM {table}"
    for projection in (_CALENDAR_COLUMNS, *conversion.CONVERSION_STEPS):
        query = f"SELECT {', '.join(projection)} FROM ({query})"
    return query


def chargebacks_sql(table: str) -> str:
    """Return the SQL equivalent of `stage_chargebacks` for the given table."""
    return f"SELECT {', '.join(_TYPED_CHARGEBACK_COLUMNS)} FROM {table}"


def count_unparseable_values(report: DataFrame) -> DataFrame:
    """Return one row counting the acceptance report's rows and its missing and unparseable timestamps, amounts and rates."""
    # Payments close in time share the same `rates` value, so group by it to validate each value only once.
    counts_by_rates = report.groupBy("rates").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("date_time")).alias("missing_date_time"),
        F.count_if(F.expr(_UNPARSEABLE_CONDITIONS["date_time"])).alias(
            "unreadable_date_time"
        ),
        F.count_if(F.isnull("amount")).alias("missing_amount"),
        F.count_if(F.expr(_UNPARSEABLE_CONDITIONS["amount"])).alias(
            "unreadable_amount"
        ),
    )
    counts = counts_by_rates.withColumns(
        {
            "missing_rates": F.when(F.isnull("rates"), F.col("row_count")),
            "unreadable_rates": F.when(
                F.expr(_UNPARSEABLE_CONDITIONS["rates"]), F.col("row_count")
            ),
        }
    ).drop("rates")
    return counts.agg(*sum_columns(*counts.columns))


def has_unparseable_values(counts: Row) -> bool:
    """Return whether the row from `count_unparseable_values` reports any unparseable value."""
    return any(counts[f"unreadable_{column}"] for column in _UNPARSEABLE_CONDITIONS)


def require_parseable(report: DataFrame) -> None:
    """Raise `UnparseableValuesError` if the acceptance report has an unparseable timestamp, amount or rate."""
    counts = count_unparseable_values(report).first()
    if has_unparseable_values(counts):
        raise UnparseableValuesError(counts)


def unreadable_columns() -> Column:
    """Return the comma-separated names of a raw payment's unparseable columns."""
    return F.concat_ws(
        ", ",
        *(
            F.when(F.expr(condition), column)
            for column, condition in _UNPARSEABLE_CONDITIONS.items()
        ),
    )
