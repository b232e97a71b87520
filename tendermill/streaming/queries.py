"""Streaming entry points. Each processes all available data and returns the stored result.

Calling again with the same `output_dir` resumes from the checkpoint. Set `every` to a trigger interval,
such as "5 minutes", to keep the stream running.
"""

from pyspark.sql import DataFrame, SparkSession

from tendermill.analyses.markets import DECLINED_THRESHOLD_USD
from tendermill.models import derived
from tendermill.models.marts import DAILY
from tendermill.plans.warehouse import Warehouse
from tendermill.sources import csv_files
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK
from tendermill.storage.store import Store
from tendermill.streaming import ingest, monitors, totals


def stream_report_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each acceptance CSV file into a warehouse exactly once as it lands, and track per-file load statistics."""
    return ingest.load_files(
        csv_files.stream_lines(spark, csv_dir),
        csv_dir,
        Warehouse(spark, output_dir).raw,
        every,
    )


def stream_stage_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the payment feed and stage it into a typed table, quarantining invalid messages."""
    return ingest.stage_messages(
        ACCEPTANCE.stream_updates(spark, data_dir), Store(spark, output_dir), every
    )


def stream_payment_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the transactions table, updating each payment as its corrections and chargeback records arrive."""
    staged_reports = derived.read_staged_reports(spark, data_dir)
    return ingest.maintain_transactions(
        staged_reports, _stream_feeds(spark, data_dir), Store(spark, output_dir), every
    )


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update a warehouse's raw tables and daily mart from both live feeds, recomputing only the affected days."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    warehouse.take_in()
    warehouse.refresh_marts(adding=[DAILY])
    ingest.maintain_marts(warehouse, _stream_feeds(spark, data_dir), every)
    return warehouse.analytics.read(DAILY)


def stream_hourly_acceptance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the payment feed's hourly acceptance rate, counting late messages separately."""
    return monitors.watch_hourly_acceptance(
        ACCEPTANCE.stream_updates(spark, data_dir), Store(spark, output_dir), every
    )


def stream_decline_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    min_messages: int = 10,
) -> DataFrame:
    """Raise an alert when most of a country's payments in a 24-hour window are declined."""
    feed = ACCEPTANCE.stream_updates(spark, data_dir)
    return monitors.monitor_declines(
        feed, Store(spark, output_dir), min_messages, every
    )


def stream_missing_chargebacks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    hours: int = 72,
) -> DataFrame:
    """Reconcile the two feeds and list the payments whose chargeback record does not arrive within `hours`."""
    report = CHARGEBACK.read(spark, data_dir)
    return monitors.monitor_missing_records(
        report, _stream_feeds(spark, data_dir), Store(spark, output_dir), hours, every
    )


def stream_chargeback_losses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the chargeback feed to the stored payments to track current lost revenue per market."""
    payments = derived.payments(spark, data_dir)
    feed = CHARGEBACK.stream_updates(spark, data_dir)
    return totals.maintain_chargeback_losses(
        payments, feed, Store(spark, output_dir), every
    )


def stream_declined_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    threshold: float = DECLINED_THRESHOLD_USD,
) -> DataFrame:
    """Track each market's declined amount and whether it exceeds a USD threshold."""
    payments = derived.payments(spark, data_dir)
    feed = ACCEPTANCE.stream_updates(spark, data_dir)
    return totals.maintain_declined_amounts(
        payments, feed, Store(spark, output_dir), threshold, every
    )


def _stream_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return ACCEPTANCE.stream_updates(spark, data_dir), CHARGEBACK.stream_updates(
        spark, data_dir
    )
