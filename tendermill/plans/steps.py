"""The main pipeline and its steps as separate jobs that a scheduler can run and retry independently.

If a warehouse was built from a data directory without loading its raw tables, pass that directory as `data_dir`.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.models.marts import SUMMARY
from tendermill.plans.warehouse import Warehouse
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK, REPORTS
from tendermill.storage.store import Store


def load(
    spark: SparkSession,
    acceptance_dir: str,
    chargeback_dir: str,
    warehouse_dir: str,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a warehouse's raw tables from two CSV directories and return loaded and rejected line counts."""
    warehouse = Warehouse(spark, warehouse_dir, database=database, strict=strict)
    warehouse.load({ACCEPTANCE: acceptance_dir, CHARGEBACK: chargeback_dir})
    return _table_sizes(warehouse.raw)


def publish(
    spark: SparkSession,
    reports_dir: str,
    warehouse_dir: str,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a warehouse's raw tables from `reports_dir`, build all six models, and return their summary."""
    Warehouse(spark, warehouse_dir, strict=strict).load(
        {report: report.read(spark, reports_dir) for report in REPORTS}
    )
    return build(spark, warehouse_dir, database)


def build(
    spark: SparkSession,
    warehouse_dir: str,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish a loaded warehouse's views, rebuild its marts, and return a summary of all six models."""
    warehouse = Warehouse(spark, warehouse_dir, database=database, strict=strict)
    warehouse.build()
    return warehouse.summary()


def check(
    spark: SparkSession, warehouse_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Run the data tests on a built warehouse, and store and return their results."""
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    warehouse.test()
    return warehouse.test_results()


def refresh(
    spark: SparkSession,
    acceptance_dir: str,
    chargeback_dir: str,
    warehouse_dir: str,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load, build and test a warehouse in a single job, and return the data test results."""
    warehouse = Warehouse(spark, warehouse_dir, database=database, strict=strict)
    warehouse.refresh(acceptance_dir, chargeback_dir)
    return warehouse.test_results()


def refresh_marts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Recompute the days changed by merges in all of a warehouse's marts, and return the marts' row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.refresh_marts()
    return _table_sizes(warehouse.analytics)


def backfill(
    spark: SparkSession,
    warehouse_dir: str,
    first: date,
    last: date,
    mart: str = SUMMARY,
) -> DataFrame:
    """Rebuild a date range of one mart from a warehouse's current raw tables, and return the mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.backfill(first, last, mart)
    return warehouse.analytics.read(mart)


def sql(
    spark: SparkSession, warehouse_dir: str, statement: str, data_dir: str | None = None
) -> DataFrame:
    """Run a SQL query against a built warehouse's models."""
    Warehouse(spark, warehouse_dir, data_dir).publish()
    return spark.sql(statement)


def unused_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the superseded table folders that can be expired in a warehouse or a stream's output directory."""
    warehouse = Warehouse(spark, output_dir)
    stores = (
        Store(spark, output_dir),
        warehouse.raw,
        warehouse.analytics,
        warehouse.audit,
    )
    folders = [
        (folder,) for store in stores for folder in store.snapshot().unused_folders()
    ]
    return spark.createDataFrame(folders, "unused_folder string")


def _table_sizes(store: Store) -> DataFrame:
    snapshot = store.snapshot()
    row_counts = (
        snapshot.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in snapshot.tables
    )
    return reduce(DataFrame.union, row_counts)
