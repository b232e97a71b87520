"""Document key helpers that let operators work on narrow DataFrames and join their results back."""

import json
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Placeholder for a null id, chosen to sort last.
NULL_ID_SENTINEL = 2**63 - 1

# A document is keyed by its id and a hash of its text. The hash only needs to distinguish rows with the same id.
KEY_COLUMNS = ["doc", "version"]
KEY_SCHEMA = "doc long, version long"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_as_utf8() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key_exprs() -> list[Column]:
    """Return the expressions that compute `KEY_COLUMNS` for a document. They never evaluate to null."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)),
        F.xxhash64(text_or_empty()),
    ]


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `KEY_COLUMNS` and the given columns for each document."""
    return docs.select(
        *(expr.alias(name) for expr, name in zip(document_key_exprs(), KEY_COLUMNS)),
        *columns,
    )


def doc_id(key_col: str = "doc") -> Column:
    """Recover the original, nullable id from a key column built by `document_key_exprs`."""
    return F.nullif(F.col(key_col), F.lit(NULL_ID_SENTINEL))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_on_expressions(
    df: DataFrame, right: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Equi-join `df` with `right`, where `on` maps each join key in `right` to an expression over `df`.

    The non-key columns of `right` are added, overwriting columns of the same name.
    """
    temp_names = {name: unique_column_name(df, name) for name in on}
    left = df.withColumns({temp_names[name]: expr for name, expr in on.items()})
    left = left.drop(*(name for name in right.columns if name not in on))
    return left.join(
        right.withColumnsRenamed(temp_names), list(temp_names.values()), how
    ).drop(*temp_names.values())


def join_on_document_key(
    docs: DataFrame, right: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents with a DataFrame that is unique on `KEY_COLUMNS`."""
    return join_on_expressions(
        docs, right, dict(zip(KEY_COLUMNS, document_key_exprs())), how
    )


def hash_bucket(num_buckets: int | Column, *columns: Column | str) -> Column:
    """Hash `columns` to a bucket in `[0, num_buckets)`. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a small table in the query plan. Unlike `createDataFrame`, reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
