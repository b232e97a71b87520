"""Split delivered feed messages into batches to apply to a store."""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.sources.reports import Report
from tendermill.storage.store import Batch, Snapshot

Feeds = Mapping[Report, DataFrame]


def pending_batches(
    snapshot: Snapshot, feeds: Feeds, max_batches: int
) -> Iterator[tuple[Batch, Feeds]]:
    """Yield up to `max_batches` batches of unprocessed delivery days, each with the feeds filtered to those days.

    A batch records the message count per feed and day. A later run therefore skips completed days, and
    reprocesses a day if it has late-arriving messages.
    """
    if max_batches < 1:
        raise ValueError("The updates need at least one batch.")
    delivery_day = F.col("delivered_at").cast("date")
    deliveries = reduce(
        DataFrame.union,
        (
            feed.select(F.lit(report.feed), delivery_day)
            for report, feed in feeds.items()
        ),
    )
    daily_counts = (
        deliveries.toDF("feed", "day").groupBy("feed", "day").count().collect()
    )
    pending = [
        (feed, day, count)
        for feed, day, count in daily_counts
        if not snapshot.has_applied({f"{feed} {day}": count})
    ]
    pending_days = sorted({day for _, day, _ in pending})

    for index in range(max_batches):
        days = pending_days[
            index
            * len(pending_days)
            // max_batches : (index + 1)
            * len(pending_days)
            // max_batches
        ]
        if days:
            batch_counts = [
                (feed, day, count)
                for feed, day, count in pending
                if days[0] <= day <= days[-1]
            ]
            # `isin` already implies the range, but only the range predicate is pushed down to the Parquet reader.
            in_batch = delivery_day.between(days[0], days[-1]) & delivery_day.isin(days)
            updated_feeds = {feed for feed, _, _ in batch_counts}
            batch_feeds = {
                report: feed.filter(in_batch)
                for report, feed in feeds.items()
                if report.feed in updated_feeds
            }
            yield {
                f"{feed} {day}": count for feed, day, count in batch_counts
            }, batch_feeds
