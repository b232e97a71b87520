"""Restatements of published daily metrics caused by the update feeds.

Old and new metrics are aggregated in a single pass. That halves the work and gives an unchanged day
bit-identical old and new revenue, whereas two separate sums over many rows could differ by rounding alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.models.transactions import notable_records
from tendermill.operators.joins import (
    REFERENCE_KEY,
    drop_null_references,
    size_aware_lookup_join,
)
from tendermill.operators.upserts import latest_updates
from tendermill.sources.reports import MESSAGE_COLUMNS

# A day's revenue counts as restated if it changes by more than this amount in USD.
REVENUE_TOLERANCE = 0.005

_COUNT_COLUMNS = ("transactions", "accepted", "chargebacks")


def compute_restatements(
    payments_df: DataFrame,
    chargebacks_df: DataFrame,
    payment_updates_df: DataFrame,
    chargeback_updates_df: DataFrame,
) -> DataFrame:
    """Return the days that the updates add, remove or change, with their old and new metrics."""
    columns = (REFERENCE_KEY, "transaction_date", "state", "amount_usd")
    latest_updates_df = latest_updates(
        payment_updates_df.select(*columns, *MESSAGE_COLUMNS)
    )
    versions_df = payments_df.select(*columns).unionByName(
        latest_updates_df, allowMissingColumns=True
    )

    is_original = F.isnull("update_id")
    records = F.coalesce("records", F.lit(1))
    disputes = F.zeroifnull("disputes")
    aggs = {
        "old": _metric_aggs(is_original, records, disputes),
        "new": _metric_aggs(
            belongs=~is_original | F.isnull("is_replaced"),
            records=F.when(F.isnull("new_flag"), records).otherwise(1),
            disputes=F.coalesce(F.col("new_flag").cast("int"), disputes),
        ),
    }
    aliased_aggs = [
        aggs[version][metric].alias(f"{version}_{metric}")
        for metric in aggs["old"]
        for version in aggs
    ]
    daily_df = (
        size_aware_lookup_join(
            versions_df,
            _summarize_reference_changes(
                chargebacks_df, payment_updates_df, chargeback_updates_df
            ),
            [REFERENCE_KEY],
        )
        .groupBy("transaction_date")
        .agg(*aliased_aggs)
    )
    restated_df = daily_df.select(
        "transaction_date", _change_type().alias("change_type"), *daily_df.columns[1:]
    )
    return restated_df.filter("change_type IS NOT NULL")


def _summarize_reference_changes(
    chargebacks_df: DataFrame,
    payment_updates_df: DataFrame,
    chargeback_updates_df: DataFrame,
) -> DataFrame:
    """Build a per-reference lookup of `records` and `disputes` (from `notable_records`), `new_flag` and `is_replaced`."""
    new_flags_df = latest_updates(
        chargeback_updates_df.select(REFERENCE_KEY, "is_chargeback", *MESSAGE_COLUMNS)
    )
    combined_df = (
        notable_records(chargebacks_df)
        .unionByName(
            new_flags_df.withColumnRenamed("is_chargeback", "new_flag"),
            allowMissingColumns=True,
        )
        .unionByName(
            payment_updates_df.select(REFERENCE_KEY, F.lit(True).alias("is_replaced")),
            allowMissingColumns=True,
        )
    )
    aggs = (
        F.max(name).alias(name)
        for name in ("records", "disputes", "new_flag", "is_replaced")
    )
    return drop_null_references(combined_df).groupBy(REFERENCE_KEY).agg(*aggs)


def _metric_aggs(
    belongs: Column, records: Column, disputes: Column
) -> dict[str, Column]:
    """Build the aggregates for the payment rows matching `belongs`, given their record and dispute counts."""
    is_accepted = F.col("state") == "ACCEPTED"
    metrics = {
        "transactions": records,
        "accepted": F.when(is_accepted, records),
        "chargebacks": disputes,
        "net_revenue_usd": F.when(
            is_accepted, F.col("amount_usd") * (records - disputes)
        ),
    }
    return {
        name: F.sum(F.when(belongs, F.zeroifnull(expr)))
        for name, expr in metrics.items()
    }


def _change_type() -> Column:
    has_changed = (
        F.abs(F.col("new_net_revenue_usd") - F.col("old_net_revenue_usd"))
        > REVENUE_TOLERANCE
    )
    for name in _COUNT_COLUMNS:
        has_changed |= F.col(f"new_{name}") != F.col(f"old_{name}")
    return (
        F.when(F.isnull("old_transactions"), "added")
        .when(F.isnull("new_transactions"), "removed")
        .when(has_changed, "changed")
    )
