"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Doc = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ne su ta ri vo el an ést ön ña 語".split()

# Column names that the operators use internally.
COLLIDING_COLUMNS = "doc version _doc _version _computed _key _part _score _text _kept key block home start node words".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that could collide with an operator's internal columns, each filled with its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def documents(
    spark: SparkSession, rows: Iterable[Doc], *extra_columns: str
) -> DataFrame:
    return with_colliding_columns(
        table(spark, rows, "doc_id long, text string"), *extra_columns
    )


def edge_case_documents(first_id: int = 9000) -> list[Doc]:
    """Return rows covering null, empty, blank and very long text; null, negative and duplicate ids; and duplicate rows."""
    rng = random.Random(99)
    duplicate_text = random_text(rng, 40)
    null_id_text = random_text(rng, 40)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "?!",
        "one",
        "NUL \0 and 🙂",
        random_text(rng, 40_000),
        "z" * 40_000,
        duplicate_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_text(rng, 40)),
        (None, null_id_text),
        (None, duplicate_text),
        (-7, random_text(rng, 30)),
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples, converting list values to tuples."""
    rows = df.select(*columns).collect() if columns else df.collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert set(row_multiset(df, *COLLIDING_COLUMNS)) == {tuple(COLLIDING_COLUMNS)}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
