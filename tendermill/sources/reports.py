"""Schemas and readers for the processor's two reports and their update feeds.

All report columns are raw strings from the processor; types are applied in staging. A feed message
contains a message ID, a delivery timestamp and a complete new report row. Delivery is at-least-once,
and redelivered messages are identical in all columns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tendermill.storage.store import Store

# Warehouse subdirectory that holds the ingested raw reports.
RAW_FOLDER = "raw"

MESSAGE_COLUMNS = ("update_id", "delivered_at")
MAX_BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Report:
    """A report's table name, feed name and columns in file order.

    In a data directory, each table is a Parquet file or directory named `<name>.parquet`. A warehouse with
    ingested reports can also be used as a data directory.
    """

    name: str
    feed: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The report schema as a DDL string."""
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def feed_schema(self) -> str:
        """The feed message schema as a DDL string."""
        return f"update_id bigint, delivered_at timestamp_ntz, {self.schema}"

    def path(self, data_dir: str) -> str:
        """Return the report's path in a non-warehouse data directory."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw report."""
        snapshot = Store(spark, f"{data_dir}/{RAW_FOLDER}").snapshot()
        if self.name in snapshot.tables:
            return snapshot.read(self.name).select(*self.columns)
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_updates(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all feed messages delivered so far."""
        return spark.read.schema(self.feed_schema).parquet(
            f"{data_dir}/{self.feed}.parquet"
        )

    def stream_updates(
        self, spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream the feed, processing any backlog in micro-batches of about `max_bytes`."""
        # A streaming source path must be a directory or a glob. A glob can also match a single file.
        pattern = f"{data_dir}/{{{self.feed}.parquet}}"
        return (
            spark.readStream.schema(self.feed_schema)
            .option("maxBytesPerTrigger", max_bytes)
            .parquet(pattern)
        )


ACCEPTANCE = Report(
    name="acceptance_report",
    feed="acceptance_updates",
    columns=(
        "external_ref",
        "status",
        "source",
        "ref",
        "date_time",
        "state",
        "cvv_provided",
        "amount",
        "country",
        "currency",
        "rates",
    ),
)
CHARGEBACK = Report(
    name="chargeback_report",
    feed="chargeback_updates",
    columns=("external_ref", "status", "source", "chargeback"),
)
REPORTS = (ACCEPTANCE, CHARGEBACK)
