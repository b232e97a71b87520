"""Manage a warehouse's two raw tables, six models and data test results."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tendermill.functions.measures import row_count, total
from tendermill.models import staging, transactions
from tendermill.models.marts import COUNTRY, DAILY, MARTS, MARTS_FOLDER, SUMMARY
from tendermill.models.staging import STAGED_CHARGEBACKS, STAGED_PAYMENTS
from tendermill.models.transactions import TRANSACTIONS, WEIGHTED_TRANSACTIONS
from tendermill.plans import raw
from tendermill.plans.batches import Feeds, pending_batches
from tendermill.plans.stored_marts import replace_marts
from tendermill.quality import data_tests
from tendermill.quality.data_tests import TEST_RESULTS
from tendermill.sources.reports import (
    ACCEPTANCE,
    CHARGEBACK,
    RAW_FOLDER,
    REPORTS,
    Report,
)
from tendermill.storage.files import HadoopPath
from tendermill.storage.scratch import materialize, create_scratch_folder
from tendermill.storage.store import Store
from tendermill.storage.views import RAW_SUFFIX, CatalogedStore, ViewCatalog

logger = logging.getLogger(__name__)

MODELS = (STAGED_PAYMENTS, STAGED_CHARGEBACKS, TRANSACTIONS, *MARTS)
UNPARSEABLE_COUNTS = "unreadable_value_counts"

_STAGED_MODEL_BY_REPORT = {ACCEPTANCE: STAGED_PAYMENTS, CHARGEBACK: STAGED_CHARGEBACKS}
_NET_REVENUE_COLUMNS = {
    DAILY: "daily_net_revenue_usd",
    COUNTRY: "total_net_revenue_usd",
    SUMMARY: "net_revenue_usd",
}


class Warehouse:
    """The tables stored under `path` and the views that analysts use to query them.

    The raw tables are the single source of truth: loads and merges modify them, and marts are always derived from
    them. A report that has not been loaded is read from `data_dir`, and ingested before its first merge.

    Views are registered as temporary views in the session and, once a `database` has been given, as permanent views in
    that database and in `<database>_raw`. Every step repoints them to the current data. With `strict`, loads and builds
    raise `UnparseableValuesError` before changing anything if a payment has an unparseable timestamp, amount or rate.

    Each step can run independently and is safe to retry after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        data_dir: str | None = None,
        database: str | None = None,
        strict: bool = False,
    ):
        if database and not path:
            raise ValueError(
                "Permanent views need a lasting output folder, or they would outlive their marts."
            )
        self.spark = spark
        self._data_dir = data_dir
        self._strict = strict
        self.path = (
            _resolve_warehouse_root(spark, path)
            if path
            else create_scratch_folder(spark, "warehouse")
        )
        self._names = ViewCatalog(spark, HadoopPath(spark, self.path), database)
        report_names = [report.name for report in REPORTS]
        self.raw = CatalogedStore(
            spark, f"{self.path}/{RAW_FOLDER}", self._names, report_names, RAW_SUFFIX
        )
        self.analytics = CatalogedStore(
            spark, f"{self.path}/{MARTS_FOLDER}", self._names, list(MARTS)
        )
        self.audit = CatalogedStore(
            spark, f"{self.path}/audit", self._names, [TEST_RESULTS]
        )

    def refresh(self, acceptance_dir: str, chargeback_dir: str) -> bool:
        """Load, build and test, and return whether all tests passed. Test failures do not block publishing."""
        self.load({ACCEPTANCE: acceptance_dir, CHARGEBACK: chargeback_dir})
        self.build()
        return self.test()

    def load(self, sources: Mapping[Report, str | DataFrame]) -> None:
        """Atomically overwrite raw tables, each from a DataFrame or the well-formed lines of a CSV directory."""
        with self.raw.update() as draft:
            raw.load(draft, sources)
            if self._strict and ACCEPTANCE in sources:
                staging.require_parseable(draft.read(ACCEPTANCE.name))

    def take_in(self, reports: Collection[Report] = REPORTS) -> None:
        """Ingest from `data_dir` any of the given reports that are not yet stored."""
        stored_tables = self.raw.snapshot().tables
        if missing := {
            report: self.report(report)
            for report in reports
            if report.name not in stored_tables
        }:
            self.load(missing)

    def merge(self, feeds: Feeds, batches: int = 1, refreshing: bool = False) -> None:
        """Upsert pending feed updates into the raw tables. If `refreshing`, refresh the marts after each batch."""
        self.take_in(feeds)
        for batch, updates in pending_batches(self.raw.snapshot(), feeds, batches):
            with self.raw.update(batch) as draft:
                raw.merge(draft, updates)
            if refreshing:
                self.refresh_marts()
        self.raw.repoint()

    def build(self) -> None:
        """Publish the views and rebuild the three marts."""
        if self._strict:
            staging.require_parseable(self.report(ACCEPTANCE))
        self.publish_views()
        self.rebuild_marts()

    def rebuild_marts(self, names: Sequence[str] = tuple(MARTS)) -> None:
        """Fully rebuild the given marts in a single transaction."""
        with self.analytics.update(
            dict.fromkeys(names, self.raw.snapshot().version)
        ) as draft:
            payments = staging.stage_payments(self.report(ACCEPTANCE))
            notable = transactions.notable_records(
                staging.stage_chargebacks(self.report(CHARGEBACK))
            )
            # Materialize the records so their size estimate reflects their row count, not the raw table's compression.
            replace_marts(
                draft,
                transactions.join_notable_records(
                    payments, materialize(notable, "notable")
                ),
                names,
            )

    def refresh_marts(self, adding: Sequence[str] = ()) -> set[date | None]:
        """Refresh the stored marts and those in `adding`, and return the incrementally recomputed days.

        Each mart records the version of the raw tables it was built from. Only days changed by later merges are
        recomputed, unless the mart is new or a report was reloaded, which triggers a full rebuild.
        """
        raw_snapshot = self.raw.snapshot()
        mart_snapshot = self.analytics.snapshot()
        source_versions = {
            name: mart_snapshot.batches.get(name, -1)
            for name in MARTS
            if name in mart_snapshot.tables or name in adding
        }
        if to_rebuild := [
            name
            for name, version in source_versions.items()
            if version < raw.last_load_version(raw_snapshot)
        ]:
            self.rebuild_marts(to_rebuild)

        to_refresh = {
            name: version
            for name, version in source_versions.items()
            if name not in to_rebuild
        }
        days = raw.days_changed_since(
            raw_snapshot, min(to_refresh.values(), default=raw_snapshot.version)
        )
        if days:
            with self.analytics.update(
                dict.fromkeys(to_refresh, raw_snapshot.version)
            ) as draft:
                replace_marts(
                    draft,
                    raw.read_weighted_for_days(raw_snapshot, days),
                    list(to_refresh),
                    days,
                )
        elif to_refresh:
            self.analytics.repoint()
        return days

    def backfill(self, first: date, last: date, mart: str = SUMMARY) -> None:
        """Rebuild only the dates from `first` to `last`, inclusive, of one stored mart from the raw tables."""
        if first > last:
            raise ValueError(f"The range from {first} to {last} has no days.")
        self.take_in()
        days = [first + timedelta(offset) for offset in range((last - first).days + 1)]
        with self.analytics.update() as draft:
            replace_marts(
                draft,
                raw.read_weighted_for_days(self.raw.snapshot(), days),
                [mart],
                days,
            )

    def test(self) -> bool:
        """Run every declared test on the published models, publish the results, and return whether all passed."""
        self.publish()
        models = {name: self.model(name) for name in MODELS if name != TRANSACTIONS}
        return data_tests.log_test_results(
            self.audit.replace(TEST_RESULTS, data_tests.run_tests(models))
        )

    def report_unreadable(self) -> Row:
        """Count unparseable timestamps, amounts and rates, log the counts, and publish them as a view."""
        counts = staging.count_unparseable_values(self.report(ACCEPTANCE)).first()
        level = (
            logging.WARNING if staging.has_unparseable_values(counts) else logging.INFO
        )
        logger.log(level, "Staged the acceptance report: %s", counts.asDict())
        columns = (f"{count}L AS {name}" for name, count in counts.asDict().items())
        self._names.define(UNPARSEABLE_COUNTS, f"SELECT {', '.join(columns)}")
        return counts

    def publish(self) -> None:
        """Register the views of an already built warehouse, for example in an analyst's own session."""
        self.publish_views()
        self.analytics.repoint()

    def publish_views(self) -> None:
        """Publish both staging views and the weighted and row-level transaction views."""
        payments, chargebacks = (
            f"@models.{self.publish_staging(report)}" for report in REPORTS
        )
        bloom_filter = transactions.bloom_filter_for(self.report(ACCEPTANCE))
        self._names.define(
            WEIGHTED_TRANSACTIONS,
            transactions.weighted_sql(payments, chargebacks, bloom_filter),
        )
        self._names.define(
            TRANSACTIONS,
            transactions.transactions_sql(payments, chargebacks, bloom_filter),
        )

    def publish_staging(self, report: Report) -> str:
        """Publish a raw report and its staging view, and return the staging view's name."""
        self._publish_report(report)
        build_sql = (
            staging.payments_sql if report is ACCEPTANCE else staging.chargebacks_sql
        )
        self._names.define(
            _STAGED_MODEL_BY_REPORT[report], build_sql(f"@raw.{report.name}")
        )
        return _STAGED_MODEL_BY_REPORT[report]

    def report(self, report: Report) -> DataFrame:
        """Read the current raw report, falling back to `data_dir` if it has not been loaded."""
        use_warehouse = self.raw.has_table(report.name) or not self._data_dir
        return report.read(self.spark, self.path if use_warehouse else self._data_dir)

    def model(self, name: str) -> DataFrame:
        """Return a model published in this session."""
        return self.spark.table(name)

    def test_results(self) -> DataFrame:
        """Return the results of the latest test run, one row per test."""
        return self.audit.read(TEST_RESULTS)

    def summary(self, names: Sequence[str] = MODELS) -> DataFrame:
        """Return one row of metrics per published model in `names`.

        Transaction count and net revenue must reconcile across the transactions view and the three marts.
        """
        return reduce(
            DataFrame.union,
            (_compute_model_metrics(name, self._to_measure(name)) for name in names),
        )

    def summary_files(self) -> dict[str, set[str]]:
        """Return the input files that `summary` would currently read for each model in this session."""
        return {name: set(self._to_measure(name).inputFiles()) for name in MODELS}

    def _to_measure(self, name: str) -> DataFrame:
        # The weighted view avoids expanding repeated rows, and counting a staging view reads no columns.
        return self.model(WEIGHTED_TRANSACTIONS if name == TRANSACTIONS else name)

    def _publish_report(self, report: Report) -> None:
        snapshot = self.raw.snapshot()
        if report.name in snapshot.tables or not self._data_dir:
            self._names.point_at_table(snapshot, report.name, RAW_SUFFIX)
        elif not Store(self.spark, f"{self._data_dir}/{RAW_FOLDER}").has_table(
            report.name
        ):
            self._names.point_at_files(
                report.name, report.path(self._data_dir), report.columns, RAW_SUFFIX
            )
        elif self._names.databases():
            raise ValueError(
                f"Permanent views would miss later loads of {self._data_dir}. Publish them from there."
            )
        else:
            Warehouse(self.spark, self._data_dir)._publish_report(report)


def _resolve_warehouse_root(spark: SparkSession, path: str) -> str:
    """Resolve a warehouse's raw or marts directory to its root, to avoid creating a nested warehouse."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return (
        parent
        if parent
        and name in (RAW_FOLDER, MARTS_FOLDER)
        and Store(spark, path).snapshot().tables
        else path
    )


def _compute_model_metrics(model: str, df: DataFrame) -> DataFrame:
    num_rows = F.count("*")
    transaction_count = F.lit(None).cast("bigint")
    net_revenue = F.lit(None).cast("double")
    if model == TRANSACTIONS:
        num_rows = transaction_count = F.zeroifnull(row_count())
        net_revenue = total("net_revenue_usd")
    elif model in MARTS:
        transaction_count = F.zeroifnull(F.sum("total_transactions"))
        net_revenue = F.zeroifnull(F.sum(_NET_REVENUE_COLUMNS[model]))
    return df.agg(
        F.lit(model).alias("model"),
        F.lit("table" if model in MARTS else "view").alias("materialization"),
        num_rows.alias("row_count"),
        transaction_count.alias("total_transactions"),
        net_revenue.alias("net_revenue_usd"),
    )
