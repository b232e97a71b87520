"""Entry points for the batch jobs. Each function runs one job and returns its result.

`output_dir` is a warehouse directory, which jobs can share and run against in any order. If it is omitted, results are
written to scratch storage for the lifetime of the application. `data_dir` provides the update feeds, and any reports
that are not already stored in the warehouse.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.models import staging
from tendermill.models.marts import COUNTRY, DAILY, SUMMARY
from tendermill.models.transactions import TRANSACTIONS
from tendermill.plans.batches import Feeds
from tendermill.plans.raw import read_loaded_and_rejected
from tendermill.plans.warehouse import MODELS, Warehouse
from tendermill.session import clone_session
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK, REPORTS, Report
from tendermill.storage.scratch import materialize

UNREADABLE_PAYMENTS = "unreadable_payments"


def load_acceptance_files(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw acceptance table from a CSV directory and return the loaded rows and rejected lines."""
    return _load_report(Warehouse(spark, output_dir), ACCEPTANCE, csv_dir)


def load_chargeback_files(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw chargeback table from a CSV directory and return the loaded rows and rejected lines."""
    return _load_report(Warehouse(spark, output_dir), CHARGEBACK, csv_dir)


def stage_acceptance(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish the typed acceptance report as a view. With `strict`, raise instead if any value is unparseable.

    Counts of unparseable timestamps, amounts and rates are logged and published in the `unreadable_value_counts` view.
    """
    warehouse = _view_only_warehouse(spark, data_dir)
    counts = warehouse.report_unreadable()
    if strict and staging.has_unparseable_values(counts):
        raise staging.UnparseableValuesError(counts)
    return warehouse.model(warehouse.publish_staging(ACCEPTANCE))


def stage_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed chargeback report as a view."""
    return spark.table(
        _view_only_warehouse(spark, data_dir).publish_staging(CHARGEBACK)
    )


def payment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payments with their chargeback records, status flags and revenue as a view."""
    _view_only_warehouse(spark, data_dir).publish_views()
    return spark.table(TRANSACTIONS)


def mart_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored mart of metrics by day."""
    return _rebuild_mart(Warehouse(spark, output_dir, data_dir), DAILY)


def mart_country_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored mart of metrics by country and currency."""
    return _rebuild_mart(Warehouse(spark, output_dir, data_dir), COUNTRY)


def mart_payment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored mart of metrics by day, country and currency."""
    return _rebuild_mart(Warehouse(spark, output_dir, data_dir), SUMMARY)


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the three views, rebuild the three marts, and return a summary of all six models."""
    warehouse = Warehouse(spark, output_dir, data_dir, database, strict)
    warehouse.build()
    return warehouse.summary()


def refresh_from_files(
    spark: SparkSession,
    acceptance_dir: str,
    chargeback_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load two CSV directories, build and test all models, and return the daily mart.

    The test results are published as `data_test_results`. `data_tests.last_test_status` gives the overall status,
    which the CLI uses as its exit code.
    """
    warehouse = Warehouse(spark, output_dir, database=database, strict=strict)
    warehouse.refresh(acceptance_dir, chargeback_dir)
    return warehouse.analytics.read(DAILY)


def merge_acceptance_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert new, late-arriving and corrected payments into the stored raw acceptance table."""
    return _merge_feed(
        Warehouse(spark, output_dir, data_dir), ACCEPTANCE, data_dir, batches
    )


def merge_chargeback_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert new, late-arriving and reversed records into the stored raw chargeback table."""
    return _merge_feed(
        Warehouse(spark, output_dir, data_dir), CHARGEBACK, data_dir, batches
    )


def incremental_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally refresh the stored daily mart from the feeds, recomputing only the affected days."""
    return _refresh_mart_incrementally(
        Warehouse(spark, output_dir, data_dir), DAILY, data_dir, batches
    )


def incremental_payment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally refresh the stored summary mart from the feeds, recomputing only the affected days."""
    return _refresh_mart_incrementally(
        Warehouse(spark, output_dir, data_dir), SUMMARY, data_dir, batches
    )


def incremental_country_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally refresh the stored country mart from the feeds, recomputing only the affected days."""
    return _refresh_mart_incrementally(
        Warehouse(spark, output_dir, data_dir), COUNTRY, data_dir, batches
    )


def backfill_summary_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2019, 9, 1),
    last: date = date(2019, 9, 30),
) -> DataFrame:
    """Merge the feeds and backfill a date range in the stored summary mart, leaving other dates unchanged.

    If the mart does not exist yet, it is built from the current reports before the merge.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    warehouse.take_in()
    if not warehouse.analytics.has_table(SUMMARY):
        warehouse.rebuild_marts([SUMMARY])
    warehouse.merge(_read_feeds(spark, data_dir))
    warehouse.backfill(first, last)
    return warehouse.analytics.read(SUMMARY)


def strict_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a strict publish on the valid payments, then on the full report, and return model metrics for each run.

    The second run is rejected if any value is unparseable, leaving the first run's output published. Rows that fail
    validation are written to the `unreadable_payments` audit table.
    """
    warehouse = Warehouse(spark, output_dir, database=database)
    payments, chargebacks = (report.read(spark, data_dir) for report in REPORTS)
    checked_payments = payments.withColumn(
        "unreadable_columns", staging.unreadable_columns()
    )
    is_parseable = F.col("unreadable_columns") == ""
    warehouse.audit.replace(UNREADABLE_PAYMENTS, checked_payments.filter(~is_parseable))

    def publish_if_valid(run_name: str, df: DataFrame) -> DataFrame:
        counts = staging.count_unparseable_values(df).first()
        if published := not staging.has_unparseable_values(counts):
            warehouse.load({ACCEPTANCE: df, CHARGEBACK: chargebacks})
            warehouse.build()
        outcome = {
            "published": published,
            "unreadable_times": F.lit(counts.unreadable_date_time).cast("bigint"),
            "unreadable_amounts": F.lit(counts.unreadable_amount).cast("bigint"),
            "unreadable_rates": F.lit(counts.unreadable_rates).cast("bigint"),
        }
        return _snapshot_model_metrics(
            warehouse, {"run": run_name, "model": F.col("model"), **outcome}
        )

    return publish_if_valid("screened", checked_payments.filter(is_parseable)).union(
        publish_if_valid("whole", payments)
    )


def maintain_warehouse(
    spark: SparkSession,
    acceptance_dir: str,
    chargeback_dir: str,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2019, 9, 1),
    last: date = date(2019, 9, 30),
) -> DataFrame:
    """Run a full warehouse maintenance cycle and return the model metrics visible to another session after each step.

    The cycle starts from the reports in `data_dir` and ends with a reload from two CSV directories. The data tests
    run after the refresh; `data_tests.last_test_status` gives their status.
    """
    warehouse = Warehouse(spark, output_dir)
    feeds = _read_feeds(spark, data_dir)
    warehouse.load({report: report.read(spark, data_dir) for report in REPORTS})
    warehouse.build()
    reader = Warehouse(clone_session(spark), warehouse.path)
    reader.publish()
    step_metrics, previous_files = [], {}

    def record_metrics(step: str) -> None:
        # Published files are immutable, so metrics can be reused for models whose input files have not changed.
        files = reader.summary_files()
        changed = [name for name in MODELS if files[name] != previous_files.get(name)]
        metrics = (
            [
                _snapshot_model_metrics(
                    reader, {"step": step, "model": F.col("model")}, changed
                )
            ]
            if changed
            else []
        )
        if len(changed) < len(MODELS):
            metrics.append(
                step_metrics[-1]
                .filter(~F.col("model").isin(changed))
                .withColumn("step", F.lit(step))
            )
        step_metrics.append(reduce(DataFrame.union, metrics))
        previous_files.update(files)

    record_metrics("build")
    warehouse.merge(feeds)
    record_metrics("merge")
    warehouse.backfill(first, last)
    record_metrics("backfill")
    warehouse.refresh_marts()
    warehouse.test()
    record_metrics("refresh")
    warehouse.rebuild_marts()
    warehouse.merge(feeds)
    warehouse.refresh_marts()
    record_metrics("rebuild")
    warehouse.load({ACCEPTANCE: acceptance_dir, CHARGEBACK: chargeback_dir})
    warehouse.rebuild_marts([DAILY])
    record_metrics("reload")
    return reduce(
        DataFrame.union,
        step_metrics,
        spark.createDataFrame([], step_metrics[0].schema).limit(0),
    )


def _view_only_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open `data_dir` only to publish views. If it is itself a warehouse, the views reflect its later loads."""
    return Warehouse(spark, data_dir, data_dir)


def _read_feeds(
    spark: SparkSession, data_dir: str, reports: Sequence[Report] = REPORTS
) -> Feeds:
    return {report: report.read_updates(spark, data_dir) for report in reports}


def _load_report(warehouse: Warehouse, report: Report, csv_dir: str) -> DataFrame:
    warehouse.load({report: csv_dir})
    return read_loaded_and_rejected(warehouse.raw.snapshot(), report)


def _rebuild_mart(warehouse: Warehouse, mart: str) -> DataFrame:
    warehouse.rebuild_marts([mart])
    return warehouse.analytics.read(mart)


def _merge_feed(
    warehouse: Warehouse, report: Report, data_dir: str, batches: int
) -> DataFrame:
    warehouse.merge(_read_feeds(warehouse.spark, data_dir, [report]), batches)
    return warehouse.raw.read(report.name).select(*report.columns, "update_id")


def _refresh_mart_incrementally(
    warehouse: Warehouse, mart: str, data_dir: str, batches: int
) -> DataFrame:
    warehouse.take_in()
    warehouse.refresh_marts(adding=[mart])
    warehouse.merge(_read_feeds(warehouse.spark, data_dir), batches, refreshing=True)
    return warehouse.analytics.read(mart)


def _snapshot_model_metrics(
    warehouse: Warehouse, labels: dict[str, object], models: Sequence[str] = MODELS
) -> DataFrame:
    """Materialize the current model metrics, with `labels` as the leading columns."""
    label_columns = (F.lit(value).alias(name) for name, value in labels.items())
    metrics = warehouse.summary(models).select(
        *label_columns, "row_count", "total_transactions", "net_revenue_usd"
    )
    return materialize(metrics, "figures")
