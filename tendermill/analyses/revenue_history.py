"""Point-in-time revenue snapshots for each delivery date, and a journal of revenue changes.

Both derive from one event timeline per reference. Updates are deduplicated to at most one event per day and feed,
so a skewed reference cannot overload a task. The full report state is never rebuilt: each snapshot is the
originally reported metrics plus the running total of deltas.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions import dates
from tendermill.models.transactions import count_chargeback_records
from tendermill.operators.joins import (
    REFERENCE_KEY,
    distinct_references,
    drop_null_references,
    size_aware_lookup_join,
)
from tendermill.operators.upserts import update_version

# Net revenue changes up to this amount in USD are omitted from the journal.
JOURNAL_TOLERANCE = 0.0001

# Sum USD amounts as decimals so that retracting a payment cancels it exactly.
_EXACT_DECIMAL_TYPE = "decimal(38, 14)"
_REVENUE_COLUMNS = ("gross_revenue_usd", "net_revenue_usd")


def build_monthly_snapshots(
    payments_df: DataFrame,
    chargebacks_df: DataFrame,
    payment_updates_df: DataFrame,
    chargeback_updates_df: DataFrame,
) -> DataFrame:
    """Return monthly metrics as of each delivery date. A null `as_of_date` marks the originally reported values."""
    events_df = _build_timeline(
        payments_df, chargebacks_df, payment_updates_df, chargeback_updates_df
    )
    addition = F.struct(
        F.lit(1).alias("sign"),
        F.col("new_months").alias("months"),
        F.col("new_record").alias("record"),
    )
    retraction = F.struct(
        F.lit(-1).alias("sign"),
        F.col("old_months").alias("months"),
        F.col("old_record").alias("record"),
    )
    deltas_df = events_df.select("day", F.inline(F.array(addition, retraction))).select(
        "day", "sign", "record.*", F.inline("months")
    )

    sign = F.col("sign")
    record_count = F.coalesce("records", F.lit(1))
    dispute_count = F.zeroifnull("disputes")
    metrics = {
        "total_transactions": sign * F.col("payments") * record_count,
        "accepted_transactions": sign * F.col("accepted") * record_count,
        "chargeback_transactions": sign * F.col("payments") * dispute_count,
        "missing_chargeback_transactions": F.when(
            F.isnull("records"), sign * F.col("payments")
        ).otherwise(0),
        "gross_revenue_usd": (sign * F.col("usd") * record_count).cast(
            _EXACT_DECIMAL_TYPE
        ),
        "net_revenue_usd": (sign * F.col("usd") * (record_count - dispute_count)).cast(
            _EXACT_DECIMAL_TYPE
        ),
    }
    daily_deltas_df = deltas_df.groupBy("payment_month", "day").agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )

    window = Window.partitionBy("payment_month").orderBy("day")
    cumulative_df = daily_deltas_df.withColumns(
        {name: F.sum(name).over(window) for name in metrics}
    )
    cumulative_df = cumulative_df.withColumn(
        "until", F.lead("day").over(window)
    ).filter("total_transactions > 0")
    deliveries_df = payment_updates_df.select("delivered_at").union(
        chargeback_updates_df.select("delivered_at")
    )
    delivery_dates = [
        day
        for (day,) in deliveries_df.select(F.col("delivered_at").cast("date"))
        .distinct()
        .collect()
    ]
    snapshots_df = cumulative_df.select(
        F.explode(_days_in_validity_range(delivery_dates)).alias("as_of_date"),
        "payment_month",
        *metrics
    )
    return snapshots_df.withColumns(
        {name: F.col(name).cast("double") for name in _REVENUE_COLUMNS}
    )


def build_change_journal(
    payments_df: DataFrame,
    chargebacks_df: DataFrame,
    payment_updates_df: DataFrame,
    chargeback_updates_df: DataFrame,
) -> DataFrame:
    """Return net revenue changes and their reasons, with one row per day, reference and feed."""
    updated_keys_df = distinct_references(
        payment_updates_df.select(REFERENCE_KEY).union(
            chargeback_updates_df.select(REFERENCE_KEY)
        )
    )
    report_dfs = (
        size_aware_lookup_join(df, updated_keys_df, [REFERENCE_KEY], "semi")
        for df in (payments_df, chargebacks_df)
    )
    old_revenue = _net_revenue("old_months", "old_record")
    new_revenue = _net_revenue("new_months", "new_record")
    reason = (
        F.when(
            (F.col("feed") == "acceptance") & (F.size("old_months") == 0), "new_payment"
        )
        .when(F.col("feed") == "acceptance", "correction")
        .when(F.col("new_record.disputes") > 0, "chargeback")
        .when(F.col("old_record.disputes") > 0, "reversal")
        .otherwise("repeats_removed")
    )
    events_df = _build_timeline(*report_dfs, payment_updates_df, chargeback_updates_df)
    return events_df.filter(
        F.isnotnull("day") & (F.abs(new_revenue - old_revenue) > JOURNAL_TOLERANCE)
    ).select(
        F.col("day").alias("posting_date"),
        REFERENCE_KEY,
        "feed",
        reason.alias("reason"),
        old_revenue.alias("old_net_revenue_usd"),
        new_revenue.alias("new_net_revenue_usd"),
    )


def _build_timeline(
    payments_df: DataFrame,
    chargebacks_df: DataFrame,
    payment_updates_df: DataFrame,
    chargeback_updates_df: DataFrame,
) -> DataFrame:
    """Return events by reference, `day` and `feed`, with monthly totals and record counts before and after each.

    Events with a null `day` load the initial state from the reports and have no prior state.
    """
    is_accepted = F.col("state").eqNullSafe("ACCEPTED")
    month = dates.month_start("transaction_date")
    accepted_usd = F.when(is_accepted, F.col("amount_usd"))
    reported_months_df = payments_df.groupBy(REFERENCE_KEY, month.alias("month")).agg(
        _month_struct(
            F.col("month"), F.count("*"), F.count_if(is_accepted), F.sum(accepted_usd)
        ).alias("reported")
    )
    new_month = _month_struct(month, F.lit(1), is_accepted, accepted_usd)
    new_record = _record_counts_struct(F.lit(1), F.col("is_chargeback"))
    events = [
        reported_months_df.drop("month"),
        count_chargeback_records(chargebacks_df).select(
            REFERENCE_KEY,
            _record_counts_struct(F.col("records"), F.col("disputes")).alias("record"),
        ),
        _get_latest_daily_updates(
            payment_updates_df, "acceptance", new_month, "updated"
        ),
        _get_latest_daily_updates(
            chargeback_updates_df, "chargeback", new_record, "record"
        ),
    ]
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), events
    )

    window = Window.partitionBy(REFERENCE_KEY).orderBy(
        "day", "feed", F.isnull("record")
    )
    before_frame, after_frame = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    old_months, new_months = (
        F.when(
            F.count("updated").over(frame) == 0, F.collect_list("reported").over(frame)
        ).otherwise(F.array(F.last("updated", ignorenulls=True).over(frame)))
        for frame in (before_frame, after_frame)
    )
    return events.select(
        REFERENCE_KEY,
        "day",
        "feed",
        F.when(F.isnotnull("day"), old_months).alias("old_months"),
        F.when(F.isnotnull("day"), new_months)
        .otherwise(F.array_compact(F.array("reported")))
        .alias("new_months"),
        F.last("record", ignorenulls=True).over(before_frame).alias("old_record"),
        F.last("record", ignorenulls=True).over(after_frame).alias("new_record"),
    )


def _month_struct(
    month: Column, payment_count: Column, accepted_count: Column, accepted_usd: Column
) -> Column:
    counts = payment_count.cast("long").alias("payments"), accepted_count.cast(
        "long"
    ).alias("accepted")
    return F.struct(
        month.alias("payment_month"), *counts, F.zeroifnull(accepted_usd).alias("usd")
    )


def _record_counts_struct(record_count: Column, dispute_count: Column) -> Column:
    return F.struct(
        record_count.cast("long").alias("records"),
        dispute_count.cast("long").alias("disputes"),
    )


def _get_latest_daily_updates(
    updates_df: DataFrame, feed: str, value: Column, output_col: str
) -> DataFrame:
    grouped = drop_null_references(updates_df).groupBy(
        REFERENCE_KEY, F.col("delivered_at").cast("date").alias("day")
    )
    return grouped.agg(
        F.lit(feed).alias("feed"), F.max_by(value, update_version()).alias(output_col)
    )


def _net_revenue(months_col: str, record_col: str) -> Column:
    undisputed_count = F.coalesce(
        F.col(record_col)["records"] - F.col(record_col)["disputes"], F.lit(1)
    )
    return F.aggregate(
        months_col, F.lit(0.0), lambda acc, month: acc + month["usd"] * undisputed_count
    )


def _days_in_validity_range(delivery_dates: Sequence[date]) -> Column:
    """Return the delivery dates in [`day`, `until`), plus null for the initial snapshot if `day` is null."""

    def is_in_range(as_of: Column) -> Column:
        return (F.isnull("day") | (as_of >= F.col("day"))) & F.coalesce(
            as_of < F.col("until"), F.lit(True)
        )

    return F.filter(
        F.array(F.lit(None).cast("date"), *map(F.lit, delivery_dates)), is_in_range
    )
