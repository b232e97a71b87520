"""Data profiling for exploring raw reports before modelling. Each profile scans a column only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions import rates, readings
from tendermill.functions.measures import count_where, percent, row_count
from tendermill.operators.groups import with_empty_groups
from tendermill.sources.reports import Report

FLAG_COLUMNS = ("status", "cvv_provided", "chargeback")
CATEGORY_COLUMNS = (*FLAG_COLUMNS, "source", "state", "country", "currency")


def profile_columns(df: DataFrame, report: Report) -> DataFrame:
    """Return null, empty, exact distinct and invalid value counts, plus min and max length, for each column."""
    category_columns = _category_columns(report)
    other_columns = [
        column for column in report.columns if column not in category_columns
    ]
    # Pre-aggregate on the categorical columns to reduce the number of rows to unpivot.
    category_values = _unpivot(
        df.groupBy(*category_columns).agg(F.count("*").alias("copies")),
        category_columns,
    )
    other_values = _unpivot(
        df.select(*other_columns, F.lit(1).alias("copies")), other_columns
    )
    return (
        with_empty_groups(
            category_values.union(other_values), "column_name", report.columns
        )
        .groupBy("column_name", "value")
        .agg(F.zeroifnull(row_count()).alias("copies"))
        .groupBy("column_name")
        .agg(
            row_count().alias("row_count"),
            count_where(F.isnull("value")).alias("null_count"),
            count_where(F.col("value") == "").alias("empty_count"),
            F.count("value").alias("distinct_count"),
            F.min(F.length("value")).cast("bigint").alias("min_length"),
            F.max(F.length("value")).cast("bigint").alias("max_length"),
            count_where(_is_invalid_value()).alias("unreadable_count"),
        )
        .select(F.lit(report.name).alias("report"), "*")
    )


def value_counts(df: DataFrame, report: Report) -> DataFrame:
    """Return the count, percentage of rows, and first and last date seen for each categorical value."""
    category_columns = _category_columns(report)
    timestamp = (
        F.expr(readings.parse_local_timestamp("date_time"))
        if "date_time" in report.columns
        else F.lit(None)
    )
    combinations = (
        df.withColumn("day", timestamp.cast("date"))
        .groupBy(*category_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    total_rows = df.agg(F.count("*")).scalar()
    return (
        _unpivot(combinations, category_columns)
        .groupBy("column_name", "value")
        .agg(
            row_count().alias("row_count"),
            percent(row_count(), total_rows).alias("share_pct"),
            F.min("first_day").alias("first_date"),
            F.max("last_day").alias("last_date"),
        )
        .select(F.lit(report.name).alias("report"), "*")
    )


def _category_columns(report: Report) -> list[str]:
    return [column for column in report.columns if column in CATEGORY_COLUMNS]


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value`, keeping the remaining columns as identifiers."""
    id_columns = [column for column in df.columns if column not in columns]
    return df.unpivot(id_columns, list(columns), "column_name", "value")


def _is_invalid_value() -> Column:
    column = F.col("column_name")
    value = F.col("value")
    return (
        F.when(value.isNull(), False)
        .when(
            column == "date_time",
            F.expr(readings.parse_local_timestamp("value")).isNull(),
        )
        .when(column == "amount", F.expr(readings.parse_amount("value")).isNull())
        .when(column == "rates", ~F.expr(rates.is_json_object("value")))
        .otherwise(column.isin(*FLAG_COLUMNS) & ~value.isin("TRUE", "FALSE"))
    )
