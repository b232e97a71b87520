"""Checks on the `external_ref` join key: uniqueness within each report and referential integrity between them."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions import readings
from tendermill.functions.measures import count_where, row_count
from tendermill.models.staging import stage_payments
from tendermill.operators.groups import sum_columns, with_empty_groups
from tendermill.operators.joins import (
    REFERENCE_KEY,
    distinct_references,
    lookup_join,
    drop_null_references,
    size_aware_lookup_join,
)
from tendermill.operators.repeats import row_hash
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK, Report
from tendermill.storage.scratch import materialize

PRESENCE_CATEGORIES = ("both", "acceptance_only", "chargeback_only", "null_reference")


def find_duplicate_references(df: DataFrame) -> DataFrame:
    """Return the non-null references that occur more than once, with their `row_count`."""
    return (
        drop_null_references(df)
        .groupBy(REFERENCE_KEY)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def count_rows_per_reference(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Count `acceptance_rows` and `chargeback_rows` per reference, including null. Uses one shuffle and no join."""
    is_payment = F.col("is_payment")
    return (
        payments.select(REFERENCE_KEY, F.lit(True).alias("is_payment"))
        .union(chargebacks.select(REFERENCE_KEY, F.lit(False)))
        .groupBy(REFERENCE_KEY)
        .agg(
            F.count_if(is_payment).alias("acceptance_rows"),
            F.count_if(~is_payment).alias("chargeback_rows"),
        )
    )


def summarise_duplicates(df: DataFrame, report: Report) -> DataFrame:
    """Summarise duplicate references in a raw report. `distinct_rows` above 1 indicates conflicting rows."""
    row_hashes = df.select(REFERENCE_KEY, row_hash(report.columns).alias("content"))
    return (
        size_aware_lookup_join(
            row_hashes, find_duplicate_references(df), [REFERENCE_KEY], "inner"
        )
        .groupBy(REFERENCE_KEY, "row_count")
        .agg(F.count_distinct("content").alias("distinct_rows"))
        .select(F.lit(report.name).alias("report"), "*")
    )


def summarise_overlap(acceptance: DataFrame, chargeback: DataFrame) -> DataFrame:
    """Count references and rows by whether the reference is in both reports, in only one, or null."""
    presence = (
        F.when(F.isnull(REFERENCE_KEY), "null_reference")
        .when(F.col("chargeback_rows") == 0, "acceptance_only")
        .when(F.col("acceptance_rows") == 0, "chargeback_only")
        .otherwise("both")
    )
    references = count_rows_per_reference(acceptance, chargeback).withColumn(
        "presence", presence
    )
    return (
        with_empty_groups(references, "presence", PRESENCE_CATEGORIES)
        .groupBy("presence")
        .agg(
            F.count(REFERENCE_KEY).alias("reference_count"),
            *sum_columns("acceptance_rows", "chargeback_rows")
        )
    )


def find_orphan_chargebacks(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Return chargebacks with no matching payment, with suggested matches based on the normalised reference."""
    orphan_refs = count_rows_per_reference(
        drop_null_references(payments), chargebacks
    ).filter("acceptance_rows = 0")
    unmatched = materialize(
        orphan_refs.select(REFERENCE_KEY, _normalised_reference().alias("loose")),
        "unmatched",
    )
    normalised_payments = drop_null_references(payments).withColumn(
        "loose", _normalised_reference()
    )
    near_matches = size_aware_lookup_join(
        normalised_payments, unmatched.select("loose").distinct(), ["loose"], "semi"
    )
    suggestions = (
        distinct_references(near_matches)
        .groupBy(_normalised_reference().alias("loose"))
        .agg(
            F.count("*").alias("near_matches"),
            F.min(REFERENCE_KEY).alias("suggested_ref"),
        )
    )
    enriched_orphans = (
        lookup_join(unmatched, suggestions, ["loose"])
        .drop("loose")
        .fillna(0, ["near_matches"])
    )
    return size_aware_lookup_join(
        chargebacks, enriched_orphans, [REFERENCE_KEY], "inner"
    )


def measure_duplicate_impact(acceptance: DataFrame, chargeback: DataFrame) -> DataFrame:
    """Compare transaction counts and net revenue per country before and after deduplicating the raw rows."""
    hashed_acceptance = acceptance.withColumn("content", row_hash(ACCEPTANCE.columns))
    payments = stage_payments(hashed_acceptance, keep=["content"])
    revenue = F.col("revenue")
    copies = F.col("copies")
    # A payment with one undisputed record or no record is one undisputed transaction, so its counts default to 1.
    non_default_counts = _count_raw_records(chargeback).filter(
        "records > 1 OR undisputed = 0"
    )
    count_columns = non_default_counts.drop(REFERENCE_KEY).columns
    return (
        size_aware_lookup_join(payments, non_default_counts, [REFERENCE_KEY])
        .fillna(1, count_columns)
        .withColumn(
            "revenue", F.when(F.col("state") == "ACCEPTED", F.col("amount_usd"))
        )
        .groupBy("content", "country", "revenue", *count_columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("country")
        .agg(
            row_count().alias("payment_rows"),
            F.sum(copies * F.col("records")).alias("transactions"),
            F.sum("distinct_records").alias("deduplicated_transactions"),
            F.zeroifnull(F.sum(revenue * copies * F.col("undisputed"))).alias(
                "net_revenue_usd"
            ),
            F.zeroifnull(F.sum(revenue * F.col("distinct_undisputed"))).alias(
                "deduplicated_net_revenue_usd"
            ),
        )
    )


def _count_raw_records(chargeback: DataFrame) -> DataFrame:
    """Count total and undisputed raw records per reference, with and without duplicates."""
    is_undisputed = ~F.expr(readings.parse_boolean("chargeback"))
    return (
        drop_null_references(chargeback)
        .groupBy(*CHARGEBACK.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(REFERENCE_KEY)
        .agg(
            row_count().alias("records"),
            count_where(is_undisputed).alias("undisputed"),
            F.count("*").alias("distinct_records"),
            F.count_if(is_undisputed).alias("distinct_undisputed"),
        )
    )


def _normalised_reference() -> Column:
    """Trim spaces from the reference and lowercase ASCII letters only."""
    return F.translate(F.trim(REFERENCE_KEY), ascii_uppercase, ascii_lowercase)
