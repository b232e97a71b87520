"""Full and incremental writes for the mart tables.

Daily-grain tables are partitioned by month and sorted by day. An incremental write recomputes only the requested days
and copies the remaining rows of the affected partitions. The country mart spans all days, so it is built from stored
daily aggregates. Days are recomputed rather than adjusted with deltas, so replaced values drop out of every aggregate,
including minimums.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.models.marts import COUNTRY, MARTS, aggregate_by_market_day
from tendermill.plans.raw import DAY, date_predicate
from tendermill.session import run_concurrently
from tendermill.storage.buckets import month_partition, month_partitions
from tendermill.storage.store import WriteTransaction

MARKET_DAY_AGGREGATES = "market_day_tallies"


def replace_marts(
    draft: WriteTransaction,
    weighted_transactions: DataFrame,
    names: Sequence[str],
    days: Collection[date | None] = (),
) -> None:
    """Rebuild marts in one pass over the transactions, in full or only for `days`, which the input must then cover."""
    aggregates = aggregate_by_market_day(weighted_transactions)
    if len(names) > 1:
        aggregates = draft.hold(aggregates)
    run_concurrently(
        draft.spark,
        [partial(_replace_mart, draft, name, aggregates, days) for name in names],
    )


def _replace_mart(
    draft: WriteTransaction,
    name: str,
    tallied: DataFrame,
    days: Collection[date | None],
) -> None:
    if name == COUNTRY:
        _replace_days(draft, MARKET_DAY_AGGREGATES, tallied, days)
        draft.replace(COUNTRY, MARTS[COUNTRY](draft.read(MARKET_DAY_AGGREGATES)))
    else:
        _replace_days(draft, name, MARTS[name](tallied), days)


def _replace_days(
    draft: WriteTransaction, table: str, df: DataFrame, days: Collection[date | None]
) -> None:
    """Overwrite the given days, or the whole table if `days` is empty.

    A full build is unpartitioned to avoid an extra shuffle. The first incremental write partitions the table by month.
    """
    if not days:
        draft.replace(table, df.sortWithinPartitions(DAY))
        return
    months = month_partitions(days) if draft.parts(table) else None
    unchanged_df = draft.read(table, months).filter(
        ~F.coalesce(date_predicate(days), F.lit(False))
    )
    draft.replace(
        table,
        unchanged_df.unionByName(df),
        month_partition(DAY),
        [DAY],
        only=months or (),
    )
