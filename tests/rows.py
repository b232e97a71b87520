"""Builders for report rows. All payments, references and corrupted values in the tests are synthetic."""

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tendermill.models.staging import stage_chargebacks, stage_payments
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK, MESSAGE_COLUMNS, REPORTS

RATES_JSON = '{"USD":1,"EUR":0.8,"GBP":0.5,"CAD":1.25,"MXN":20,"SEK":9.5}'

_MESSAGE_FIELDS = [("update_id", pa.int64()), ("delivered_at", pa.timestamp("us"))]
SCHEMAS = {
    name: pa.schema(
        [*metadata_fields, *((column, pa.string()) for column in report.columns)]
    )
    for report in REPORTS
    for name, metadata_fields in ((report.name, []), (report.feed, _MESSAGE_FIELDS))
}


def make_payment(external_ref: str | None = "p", **changes: str | None) -> dict:
    """Build a valid, accepted payment of 100 USD, with any field overrides from `changes`."""
    return {
        "external_ref": external_ref,
        "status": "TRUE",
        "source": "MAIN",
        "ref": f"invoice-{external_ref}",
        "date_time": "2019-01-10T12:00:00.000Z",
        "state": "ACCEPTED",
        "cvv_provided": "TRUE",
        "amount": "100.00",
        "country": "US",
        "currency": "USD",
        "rates": RATES_JSON,
        **changes,
    }


def record(
    external_ref: str | None = "p",
    chargeback: str | None = "FALSE",
    **changes: str | None,
) -> dict:
    """Build a chargeback record."""
    return {
        "external_ref": external_ref,
        "status": "TRUE",
        "source": "MAIN",
        "chargeback": chargeback,
        **changes,
    }


def make_message(update_id: int, delivered_at: str, row: dict) -> dict:
    """Wrap a report row in a feed message."""
    return {
        "update_id": update_id,
        "delivered_at": datetime.fromisoformat(delivered_at),
        **row,
    }


def create_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame from `rows` using the named table's schema."""
    ntz_schema = from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]), ntz_schema
    )


def create_staged_payments(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a staged payments DataFrame from raw rows."""
    return stage_payments(create_table_df(spark, ACCEPTANCE.name, rows))


def create_staged_reports(
    spark: SparkSession, payments: Sequence[dict], chargebacks: Sequence[dict] = ()
) -> tuple[DataFrame, DataFrame]:
    """Create staged payment and chargeback DataFrames from report rows."""
    return create_staged_payments(spark, payments), stage_chargebacks(
        create_table_df(spark, CHARGEBACK.name, chargebacks)
    )


def create_staged_messages(
    spark: SparkSession, payments: Sequence[dict] = (), chargebacks: Sequence[dict] = ()
) -> tuple[DataFrame, DataFrame]:
    """Create staged payment and chargeback DataFrames from feed messages."""
    return (
        stage_payments(
            create_table_df(spark, ACCEPTANCE.feed, payments), keep=MESSAGE_COLUMNS
        ),
        stage_chargebacks(
            create_table_df(spark, CHARGEBACK.feed, chargebacks), keep=MESSAGE_COLUMNS
        ),
    )


def append_rows(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each named table in `data_dir`. Any other missing tables are created empty."""
    for name, schema in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write to a temporary path and rename, so a running stream never reads a partial file.
            temp_file = data_dir / "unfinished"
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema), temp_file
            )
            temp_file.rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)
