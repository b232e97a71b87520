"""Load the warehouse's two raw tables, merge updates into them, and track which days have changed.

Whether loaded or merged, each row has the report's columns, its source `file_name`, and the `update_id` and
`delivered_at` of the update that wrote it. Payments also have a `transaction_date`, used to partition buckets and sort
files, so reading a few days scans only the matching month partitions and skips most of each file.
"""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions import readings
from tendermill.models import transactions
from tendermill.models.staging import stage_chargebacks, stage_payments
from tendermill.operators.joins import REFERENCE_KEY, lookup_join
from tendermill.operators.upserts import (
    latest_updates,
    filter_newer_updates,
    with_null_update_metadata,
)
from tendermill.plans.batches import Feeds
from tendermill.session import run_concurrently
from tendermill.sources import csv_files
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK, MESSAGE_COLUMNS, Report
from tendermill.storage.buckets import KeyedTable
from tendermill.storage.store import WriteTransaction, Snapshot

DAY = "transaction_date"
TABLES = {
    ACCEPTANCE: KeyedTable(ACCEPTANCE.name, [REFERENCE_KEY], order=[DAY], month_of=DAY),
    CHARGEBACK: KeyedTable(CHARGEBACK.name, [REFERENCE_KEY], month_of="delivered_at"),
}
# The subset of the chargeback table that the marts need: a few percent of the references, and three columns.
NOTABLE_RECORDS = KeyedTable("notable_records", [REFERENCE_KEY])

# Store metadata keys for the last version that changed all days, and the last version that changed a given day.
_ALL_DAYS_KEY = "all days"
_DAY_KEY_PREFIX = "day "

# Flag column: true if a stored row matched an update from its own report's feed, false if from the other feed.
_IS_OWN = "is_own"


class _ChangeSet(NamedTuple):
    """The `rows` to upsert, and the references, update metadata and dates of the `outgoing` rows they replace."""

    rows: DataFrame
    outgoing: DataFrame


def rejected_table_name(report: Report) -> str:
    """Return the name of the quarantine table for a report's malformed lines."""
    return f"{report.name}_rejected"


def null_reference_table_name(report: Report) -> str:
    """Return the name of the quarantine table for a report's updates with a null payment reference."""
    return f"{report.feed}_without_reference"


def load(draft: WriteTransaction, sources: Mapping[Report, str | DataFrame]) -> None:
    """Overwrite each report's raw table and rejected lines from a DataFrame or a CSV directory."""
    for report in sources:
        _reset_table(draft, report)
    run_concurrently(
        draft.spark,
        [partial(_fill, draft, report, source) for report, source in sources.items()],
    )


def append_lines(
    draft: WriteTransaction, report: Report, lines: DataFrame, csv_dir: str
) -> DataFrame:
    """Parse lines read from `csv_dir`, append them to the raw and rejected tables, and return all written rows."""
    rejected_table = rejected_table_name(report)
    df = _to_storage_schema(
        report,
        with_null_update_metadata(csv_files.parse_lines(lines, csv_dir, report)),
        "rejected_line",
    )
    _mark_all_days_changed(draft)
    return draft.append_split(
        df,
        destination=F.when(F.isnull("rejected_line"), report.name).otherwise(
            rejected_table
        ),
        columns={
            report.name: df.drop("rejected_line").columns,
            rejected_table: ["file_name", "rejected_line"],
        },
    )


def read_loaded_and_rejected(snapshot: Snapshot, report: Report) -> DataFrame:
    """Return loaded and rejected rows. Rejected rows have null report columns and their text in `rejected_line`."""
    loaded = snapshot.read(report.name).select("file_name", *report.columns)
    return loaded.unionByName(
        snapshot.read(rejected_table_name(report)), allowMissingColumns=True
    )


def merge(draft: WriteTransaction, feeds: Feeds) -> None:
    """Upsert a batch of feed messages and record the affected transaction dates.

    An update is applied only if it is newer than the one that wrote the stored row, so merges are idempotent and
    batches can arrive in any order. All change sets are computed first, then written to the tables concurrently.
    """
    has_both_tables = all(report.name in draft.tables for report in TABLES)
    prep_tasks = [
        partial(step, draft, *feed)
        for step in (_deduplicate_updates, quarantine_unreferenced)
        for feed in feeds.items()
    ]
    if has_both_tables and NOTABLE_RECORDS.name not in draft.tables:
        prep_tasks.append(
            lambda: NOTABLE_RECORDS.start(
                draft, draft.hold(_build_notable_records(draft))
            )
        )
    latest = dict(zip(feeds, run_concurrently(draft.spark, prep_tasks)))

    lookups = {report: {report: updates} for report, updates in latest.items()}
    if has_both_tables:
        # A chargeback affects the dates of its payments, so one lookup in the payments table serves both feeds.
        lookups[ACCEPTANCE] = latest
    matches = dict(
        zip(
            lookups,
            run_concurrently(
                draft.spark,
                [
                    partial(_find_matching_rows, draft, *lookup)
                    for lookup in lookups.items()
                ],
            ),
        )
    )
    diff_tasks = [
        partial(_build_change_set, draft, latest[report], matches[report])
        for report in feeds
    ]
    change_sets = dict(zip(feeds, run_concurrently(draft.spark, diff_tasks)))

    write_tasks = [
        partial(TABLES[report].upsert, draft, changes.rows, outgoing=changes.outgoing)
        for report, changes in change_sets.items()
    ]
    if has_both_tables:
        write_tasks.append(
            partial(
                _mark_days_changed,
                draft,
                _affected_days(change_sets, latest, matches[ACCEPTANCE]),
            )
        )
        if CHARGEBACK in change_sets:
            chargebacks, outgoing = change_sets[CHARGEBACK]
            notable = transactions.notable_records(stage_chargebacks(chargebacks))
            write_tasks.append(
                partial(NOTABLE_RECORDS.upsert, draft, notable, chargebacks, outgoing)
            )
    else:
        _mark_all_days_changed(draft)
    run_concurrently(draft.spark, write_tasks)


def quarantine_unreferenced(
    draft: WriteTransaction, report: Report, updates: DataFrame
) -> None:
    """Quarantine updates with a null payment reference, deduplicating redelivered messages."""
    unreferenced = draft.hold(updates.filter(F.isnull(REFERENCE_KEY)).distinct())
    KeyedTable(null_reference_table_name(report), ["update_id"]).upsert(
        draft, unreferenced
    )


def last_load_version(snapshot: Snapshot) -> int:
    """Return the last version of the raw tables that marked all days as changed, such as a full load."""
    return snapshot.batches.get(_ALL_DAYS_KEY, 0)


def days_changed_since(snapshot: Snapshot, version: int) -> set[date | None]:
    """Return the days changed by merges after `version`, which must be no older than `last_load_version`."""
    day_keys = (
        key
        for key, changed_version in snapshot.batches.items()
        if changed_version > version and key.startswith(_DAY_KEY_PREFIX)
    )
    return {
        None if day == "None" else date.fromisoformat(day)
        for day in (key.removeprefix(_DAY_KEY_PREFIX) for key in day_keys)
    }


def date_predicate(days: Collection[date | None]) -> Column:
    """Build a predicate on date literals that can be pushed down to the Parquet reader to skip other days."""
    is_listed = F.col(DAY).isin(sorted(filter(None, days)))
    return is_listed | F.isnull(DAY) if None in days else is_listed


def read_weighted_for_days(
    snapshot: Snapshot, days: Collection[date | None]
) -> DataFrame:
    """Return the weighted transactions for `days`, filtering payments before parsing and joining them."""
    payments = stage_payments(
        TABLES[ACCEPTANCE].months_of(snapshot, days).filter(date_predicate(days))
    )
    return transactions.join_notable_records(payments, _build_notable_records(snapshot))


def _to_storage_schema(report: Report, df: DataFrame, *extra_columns: str) -> DataFrame:
    file_name_expr = (
        "file_name" if "file_name" in df.columns else "string(NULL) AS file_name"
    )
    date_exprs = (
        [f"date({readings.parse_local_timestamp('date_time')}) AS {DAY}"]
        if report is ACCEPTANCE
        else []
    )
    return df.selectExpr(
        file_name_expr, *report.columns, *MESSAGE_COLUMNS, *date_exprs, *extra_columns
    )


def _fill(draft: WriteTransaction, report: Report, source: str | DataFrame) -> None:
    if isinstance(source, str):
        append_lines(draft, report, csv_files.read_lines(draft.spark, source), source)
    else:
        TABLES[report].start(
            draft,
            _to_storage_schema(
                report, with_null_update_metadata(source.select(*report.columns))
            ),
        )


def _deduplicate_updates(
    draft: WriteTransaction, report: Report, updates: DataFrame
) -> DataFrame:
    """Return the latest update for each reference, converted to the storage schema."""
    return draft.hold(_to_storage_schema(report, latest_updates(updates)))


def _find_matching_rows(
    draft: WriteTransaction, report: Report, latest: Feeds
) -> DataFrame:
    """Return the references, update metadata and dates of a report's stored rows that match the `latest` updates.

    The result is materialized because each lookup for a large batch sends a Bloom filter through the driver.
    """
    table = TABLES[report]
    keys = (
        updates.select(REFERENCE_KEY, F.lit(feed_report == report).alias(_IS_OWN))
        for feed_report, updates in latest.items()
    )
    matches = table.rows_of(draft, reduce(DataFrame.union, keys), _IS_OWN)
    return draft.hold(
        matches.select(
            REFERENCE_KEY, *MESSAGE_COLUMNS, *table.order, _IS_OWN
        ).distinct()
    )


def _build_change_set(
    draft: WriteTransaction, latest: DataFrame, found: DataFrame
) -> _ChangeSet:
    """Return the `latest` updates that insert or replace rows, along with the rows in `found` that they replace."""
    found = found.filter(_IS_OWN).drop(_IS_OWN)
    if found.filter(F.isnotnull("update_id")).isEmpty():
        return _ChangeSet(latest, found)
    newer = draft.hold(filter_newer_updates(found, latest))
    return _ChangeSet(
        newer,
        draft.hold(
            lookup_join(
                found,
                newer.select(REFERENCE_KEY).hint("merge"),
                [REFERENCE_KEY],
                "semi",
            )
        ),
    )


def _affected_days(
    change_sets: Mapping[Report, _ChangeSet], latest: Feeds, found: DataFrame
) -> DataFrame:
    """Return the old and new payment dates of the updated references. `found` holds their existing payments."""
    payments = (
        [change_sets[ACCEPTANCE].rows, change_sets[ACCEPTANCE].outgoing]
        if ACCEPTANCE in change_sets
        else []
    )
    if CHARGEBACK in change_sets:
        chargebacks = change_sets[CHARGEBACK].rows
        matched_payments = found.filter(~F.col(_IS_OWN))
        if chargebacks is not latest[CHARGEBACK]:
            # Some updates may be stale. They are not applied, so they do not affect any dates.
            matched_payments = lookup_join(
                matched_payments,
                chargebacks.select(REFERENCE_KEY).hint("merge"),
                [REFERENCE_KEY],
                "semi",
            )
        payments.append(matched_payments)
    return reduce(DataFrame.union, (df.select(DAY) for df in payments))


def _reset_table(draft: WriteTransaction, report: Report) -> None:
    """Drop a report's raw and rejected tables and clear its feed progress."""
    draft.drop(report.name, rejected_table_name(report))
    draft.batches = {
        key: progress
        for key, progress in draft.batches.items()
        if not key.startswith(report.feed)
    }
    _mark_all_days_changed(draft)


def _mark_days_changed(draft: WriteTransaction, days: DataFrame) -> None:
    draft.batches.update(
        {
            f"{_DAY_KEY_PREFIX}{day}": draft.version
            for (day,) in days.distinct().collect()
        }
    )


def _mark_all_days_changed(draft: WriteTransaction) -> None:
    draft.drop(NOTABLE_RECORDS.name)
    draft.batches[_ALL_DAYS_KEY] = draft.version


def _build_notable_records(snapshot: Snapshot) -> DataFrame:
    if NOTABLE_RECORDS.name in snapshot.tables:
        return snapshot.read(NOTABLE_RECORDS.name)
    return transactions.notable_records(
        stage_chargebacks(snapshot.read(CHARGEBACK.name))
    )
