"""Transactions: payments left-joined to chargeback records on the reference.

A reference that is duplicated in both reports causes join fan-out. To avoid a quadratic join, records
are counted per reference first. The result is the *weighted* form, where column `copies` is the number
of identical transactions a row represents. Every aggregate in the library uses this form; only row-level
outputs explode the copies.

Nearly all references are *regular*: they have exactly one record, and it is undisputed. Irregular references can be
found without the other payment columns, so in a large report only their payments need a full-row shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.operators.groups import sum_columns
from tendermill.operators.joins import (
    REFERENCE_KEY,
    large_lookup,
    drop_null_references,
    size_aware_lookup_join,
)
from tendermill.operators.repeats import COPIES_PER_BLOCK, OVERFLOW_TASKS
from tendermill.operators.sieves import Sieve
from tendermill.storage.sizes import estimated_bytes, fits_broadcast

TRANSACTIONS = "payment_transactions"
WEIGHTED_TRANSACTIONS = "weighted_transactions"

# Columns that distinguish a missing record from a record with no chargeback.
COVERAGE_COLUMNS = ("raw_is_chargeback", "is_missing_chargeback_data")

# Columns derived from a payment and `raw_is_chargeback`, which is null if the payment has no record.
_OUTCOME_COLUMNS = (
    "raw_is_chargeback",
    "raw_is_chargeback <=> true AS is_chargeback",
    "raw_is_chargeback IS NULL AS is_missing_chargeback_data",
    "state <=> 'ACCEPTED' AS is_accepted",
    "state <=> 'DECLINED' AS is_declined",
    "if(state = 'ACCEPTED' AND raw_is_chargeback IS NOT TRUE, amount_usd, 0D) AS net_revenue_usd",
    "if(state = 'ACCEPTED', amount_usd, 0D) AS gross_revenue_usd",
)

_RECORD_COUNTS_SQL = """
    SELECT external_ref, is_chargeback AS raw_is_chargeback, count(*) AS records
    FROM {chargebacks}
    WHERE external_ref IS NOT NULL
    GROUP BY external_ref, is_chargeback"""
_COLUMNS = f"payment.*, {', '.join(_OUTCOME_COLUMNS)}"
_WEIGHTED_COLUMNS = f"{_COLUMNS}, coalesce(records, 1L) AS copies"

# Payments with a null reference get a salted join key that matches no record and spreads them across all tasks.
# Since the join key is not a grouping column, adaptive query execution (AQE) can also split a skewed reference.
_JOIN_SQL = f"""
    SELECT {_WEIGHTED_COLUMNS}
    FROM {{payments}} AS payment
    LEFT JOIN record
    ON coalesce('=' || payment.external_ref, string(hash(transaction_timestamp))) = '=' || record.external_ref"""

# Rows of a skewed reference are exploded across `OVERFLOW_TASKS` tasks. There are fewer skewed references than tasks,
# so they can be broadcast. Normally there are none, and AQE prunes their branch before it reads any payment.
_SKEW_THRESHOLD_SQL = f"(SELECT greatest({COPIES_PER_BLOCK}, sum(records) / {OVERFLOW_TASKS}) FROM record)"
_EXPLODE_BLOCKS_SQL = f"explode(sequence(0, copies - 1, {COPIES_PER_BLOCK})) AS skipped"
_ROWS_SQL = f"""
    SELECT * EXCEPT (copies, skipped, copy)
    FROM (
        SELECT *, {_EXPLODE_BLOCKS_SQL} FROM ({_JOIN_SQL}) WHERE copies <= {_SKEW_THRESHOLD_SQL}
        UNION ALL
        SELECT /*+ REPARTITION({OVERFLOW_TASKS}) */ *, {_EXPLODE_BLOCKS_SQL}
        FROM (
            SELECT /*+ BROADCAST(heavy) */ {_WEIGHTED_COLUMNS}
            FROM {{payments}} AS payment
            JOIN (SELECT * FROM record WHERE records > {_SKEW_THRESHOLD_SQL}) AS heavy ON payment.external_ref = heavy.external_ref
        )
    )
    LATERAL VIEW explode(sequence(skipped + 1, least(copies, skipped + {COPIES_PER_BLOCK}))) AS copy"""

_IRREGULAR_REFERENCES_SQL = """
    SELECT external_ref
    FROM (SELECT external_ref, is_chargeback FROM {chargebacks} UNION ALL SELECT external_ref, NULL FROM {payments})
    WHERE external_ref IS NOT NULL
    GROUP BY external_ref
    HAVING count(is_chargeback) != 1 OR bool_or(is_chargeback)"""
_DEFAULT_RECORD_SQL = (
    "LATERAL VIEW inline(array(struct(false, 1L))) AS raw_is_chargeback, records"
)
# Approximate bytes of report files per irregular reference. Only used to size the Bloom filter.
_BYTES_PER_IRREGULAR_KEY = 256


def build_transactions(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Join the two staged reports into one row per transaction, with status flags and gross and net revenue."""
    query = transactions_sql("{payments}", "{chargebacks}")
    return payments.sparkSession.sql(query, payments=payments, chargebacks=chargebacks)


def weighted_with_coverage(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Build weighted transactions from the two staged reports, with all transaction columns and `copies`."""
    return weight_transactions(
        large_lookup(payments, count_chargeback_records(chargebacks), [REFERENCE_KEY])
    )


def weighted_transactions(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Build weighted transactions without `COVERAGE_COLUMNS`, which only requires joining `notable_records`."""
    return join_notable_records(payments, notable_records(chargebacks))


def join_notable_records(payments: DataFrame, notable_counts: DataFrame) -> DataFrame:
    """Build `weighted_transactions` from precomputed `notable_records`."""
    joined = size_aware_lookup_join(
        payments, notable_counts, [REFERENCE_KEY], few_match=True
    )
    # Without the alias, Spark would resolve a filter against the dropped columns, which are not valid here.
    return (
        weight_transactions(joined).drop(*COVERAGE_COLUMNS).alias(WEIGHTED_TRANSACTIONS)
    )


def bloom_filter_for(report: DataFrame) -> Sieve | None:
    """Return a Bloom filter sized for the acceptance report, or None if it is so small that a plain join is faster.

    The queries below return the same rows with any Bloom filter or none, even after the reports have changed.
    """
    return (
        None
        if fits_broadcast(report)
        else Sieve([REFERENCE_KEY], estimated_bytes(report) // _BYTES_PER_IRREGULAR_KEY)
    )


def weighted_sql(
    payments: str, chargebacks: str, bloom_filter: Sieve | None = None
) -> str:
    """Return the SQL equivalent of `weighted_with_coverage`. It embeds nothing about the tables' current rows."""
    return _build_join_sql(_JOIN_SQL, _WEIGHTED_COLUMNS, bloom_filter).format(
        payments=payments, chargebacks=chargebacks
    )


def transactions_sql(
    payments: str, chargebacks: str, bloom_filter: Sieve | None = None
) -> str:
    """Return the SQL equivalent of `build_transactions` for the given tables, also usable as a view definition."""
    return _build_join_sql(_ROWS_SQL, _COLUMNS, bloom_filter).format(
        payments=payments, chargebacks=chargebacks
    )


def count_chargeback_records(chargebacks: DataFrame) -> DataFrame:
    """Count the `records` for each non-null reference, and how many of them are `disputes`."""
    counts = F.count("*").alias("records"), F.count_if("is_chargeback").alias(
        "disputes"
    )
    return drop_null_references(chargebacks).groupBy(REFERENCE_KEY).agg(*counts)


def with_record_counts(payments: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the `count_chargeback_records` columns to staged payments, null if unmatched. Joins only irregular references."""
    references = (
        drop_null_references(payments)
        .select(REFERENCE_KEY)
        .unionByName(counts, allowMissingColumns=True)
    )
    totals = references.groupBy(REFERENCE_KEY).agg(*sum_columns("records", "disputes"))
    joined = size_aware_lookup_join(
        payments,
        totals.filter("records != 1 OR disputes > 0"),
        [REFERENCE_KEY],
        few_match=True,
    )
    has_record = F.isnotnull(REFERENCE_KEY) & ~F.col("records").eqNullSafe(0)
    defaults = {"records": 1, "disputes": 0}
    return joined.withColumns(
        {
            name: F.when(has_record, F.coalesce(name, F.lit(n)))
            for name, n in defaults.items()
        }
    )


def notable_records(chargebacks: DataFrame) -> DataFrame:
    """Return the rows of `count_chargeback_records` that can affect counts or revenue, typically a few percent.

    A payment with a single undisputed record is one transaction at full revenue, the same as a payment with no record.
    """
    return count_chargeback_records(chargebacks).filter("records > 1 OR disputes > 0")


def weight_transactions(payments: DataFrame) -> DataFrame:
    """Build weighted transactions from staged payments with `count_chargeback_records` columns, null if unmatched."""
    payment_columns = [
        column for column in payments.columns if column not in ("records", "disputes")
    ]
    unpivot_expr = """
        stack(2, true, disputes, if(records IS NULL, NULL, false), coalesce(records - disputes, 1))
        AS (raw_is_chargeback, copies)"""
    return (
        payments.selectExpr(*payment_columns, unpivot_expr)
        .filter("copies > 0")
        .selectExpr(*payment_columns, *_OUTCOME_COLUMNS, "copies")
    )


def _build_join_sql(join_sql: str, columns: str, bloom_filter: Sieve | None) -> str:
    """Add the `record` CTE to `join_sql`, which selects `columns`. Payments the Bloom filter rules out bypass the join."""
    if bloom_filter is None:
        return f"WITH record AS ({_RECORD_COUNTS_SQL}) {join_sql}"
    needs_join = f"(external_ref IS NULL OR {bloom_filter.lets_through('irregular')})"
    return f"""
        WITH irregular AS ({_IRREGULAR_REFERENCES_SQL}),
             doubtful_records AS (SELECT * FROM {{chargebacks}} WHERE {needs_join}),
             record AS ({_RECORD_COUNTS_SQL.format(chargebacks="doubtful_records")}),
             doubtful AS (SELECT * FROM {{payments}} WHERE {needs_join}),
             regular AS (SELECT * FROM {{payments}} WHERE NOT {needs_join})
        {join_sql.format(payments="doubtful")}
        UNION ALL
        SELECT {columns} FROM regular AS payment {_DEFAULT_RECORD_SQL}"""
