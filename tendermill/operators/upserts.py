"""Upsert feed messages into a report: the latest update for a reference replaces all of its rows.

The latest update is determined from the message contents alone, so out-of-order or duplicate
delivery cannot change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.operators.joins import (
    REFERENCE_KEY,
    batch_lookup_join,
    drop_null_references,
)


def update_version() -> Column:
    """Return the version used to order updates. The highest version takes precedence."""
    return F.struct("delivered_at", "update_id")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each non-null reference. Partial aggregation deduplicates before the shuffle."""
    payload = F.struct(*updates.drop(REFERENCE_KEY).columns)
    latest = (
        drop_null_references(updates)
        .groupBy(REFERENCE_KEY)
        .agg(F.max_by(payload, update_version()).alias("content"))
    )
    return latest.select(REFERENCE_KEY, "content.*")


def with_null_update_metadata(report: DataFrame) -> DataFrame:
    """Add null update metadata columns so that a report with no updates yet matches the upsert target schema."""
    null_value = F.lit(None)
    return report.withColumns(
        {
            "update_id": null_value.cast("bigint"),
            "delivered_at": null_value.cast("timestamp_ntz"),
        }
    )


def filter_newer_updates(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the rows of `latest_updates` for which `target` has neither the same update nor a newer one."""
    applied = target.filter("update_id IS NOT NULL").select(
        REFERENCE_KEY, update_version().alias("applied")
    )
    is_newer = F.isnull("applied") | (update_version() > F.col("applied"))
    return (
        batch_lookup_join(latest, applied, [REFERENCE_KEY])
        .filter(is_newer)
        .drop("applied")
    )
