"""Tests for transactional table writes and scratch storage."""

from datetime import date
from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tendermill.session import run_concurrently
from tendermill.storage.buckets import BUCKET_BYTES_SETTING, KeyedTable
from tendermill.storage.scratch import get_shared_folder
from tendermill.storage.store import Store
from tests.compare import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def pairs(spark):
    def create_df(*rows: tuple[str | None, int]):
        structs = [
            F.struct(
                F.lit(key).cast("string").alias("key"), F.lit(value).alias("value")
            )
            for key, value in rows
        ]
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))

    return create_df


def list_files_recursively(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def test_failed_transaction_rolls_back(store, pairs, tmp_path):
    store.replace("first", pairs(("a", 1)))
    files_before = list_files_recursively(tmp_path)
    with pytest.raises(PySparkException), store.update({"feed": 1}) as txn:
        written_df = txn.replace("first", pairs(("a", 2)))
        txn.replace("second", written_df.filter(F.raise_error("stopped").isNull()))

    assert store.read("first").collect() == [("a", 1)]
    assert not store.has_table("second") and not store.has_applied({"feed": 1})
    assert list_files_recursively(tmp_path) == files_before


def test_failed_step_rolls_back_concurrent_steps(spark, store, pairs, tmp_path):
    has_failed = Event()

    def fail():
        has_failed.set()
        raise RuntimeError("stopped")

    def write_after_failure():
        assert has_failed.wait(60)
        txn.replace("table", pairs(("a", 1)))

    with pytest.raises(RuntimeError, match="stopped"), store.update() as txn:
        run_concurrently(spark, [write_after_failure, fail])
    assert "table" in txn.tables and not list_files_recursively(tmp_path)


def test_changes_are_visible_only_after_commit(store, pairs):
    previous_df = store.replace("table", pairs(("a", 1)))
    with store.update({"feed": 3}) as txn:
        txn.replace("table", pairs(("b", 2)))
        assert store.read("table").collect() == [("a", 1)]

    assert store.read("table").collect() == [("b", 2)]
    assert previous_df.collect() == [("a", 1)]
    assert store.has_applied({"feed": 2}) and not store.has_applied({"feed": 4})


def test_write_conflict_rejects_second_commit(store, pairs):
    with pytest.raises(FileExistsError), store.update() as slower_txn:
        slower_txn.replace("table", pairs(("slower", 1)))
        store.replace("table", pairs(("faster", 1)))
    assert store.read("table").collect() == [("faster", 1)]


@pytest.mark.parametrize("bucket_bytes", ["1000000", "300"])
def test_upsert_replaces_all_rows_for_key_and_writes_plain_parquet(
    store, pairs, set_conf, bucket_bytes
):
    set_conf(BUCKET_BYTES_SETTING, bucket_bytes)
    table = KeyedTable("table", ["key"])
    batches = [
        [("a", 0), ("a", 0), ("b", 0), ("b", 0), (None, 0), ("gone", 0)],
        [("a", 1), ("c", 1), ("d", 1)],
        [("c", 2), ("c", 2), (None, 2)],
    ]
    for batch in batches:
        with store.update() as txn:
            table.upsert(txn, txn.hold(pairs(*batch)))
    with store.update() as txn:
        table.upsert(txn, pairs(("d", 3)), keys=pairs(("d", 0), ("gone", 0)))

    expected = [("a", 1), ("b", 0), ("b", 0), ("c", 2), ("c", 2), ("d", 3), (None, 2)]
    assert_same_rows(store.read("table").collect(), expected)
    assert_same_rows(
        store.spark.read.parquet(store.snapshot().path_pattern("table")).collect(),
        expected,
    )
    assert "Join" not in store.read("table")._jdf.queryExecution().toString()


def test_bucket_count_grows_with_table_size(spark, store, set_conf):
    set_conf(BUCKET_BYTES_SETTING, "4000")
    table = KeyedTable("table", ["id"])
    for row_count in (10, 9000):
        with store.update() as txn:
            table.upsert(txn, txn.hold(spark.range(row_count)))
    assert (
        len(store.snapshot().parts("table")) > 4 and store.read("table").count() == 9000
    )
    assert len(table.rows_of(store.snapshot(), spark.range(5, 6)).inputFiles()) == 1


def test_upsert_across_all_buckets_rewrites_only_affected_month_partitions(
    spark, store, set_conf
):
    def list_non_march_files() -> set[str]:
        return {
            file
            for file in store.read("table").inputFiles()
            if "-in-2019-03" not in file
        }

    set_conf(BUCKET_BYTES_SETTING, "4000")
    table = KeyedTable("table", ["id"], month_of="day")
    df = spark.range(900, numPartitions=1).selectExpr(
        "id", "date_add(DATE'2019-01-01', int(id % 90)) AS day"
    )
    with store.update() as txn:
        table.start(txn, txn.hold(df))
    files_before = list_non_march_files()
    with store.update() as txn:
        table.upsert(
            txn,
            txn.hold(df.filter("month(day) = 3").withColumn("day", F.last_day("day"))),
        )

    assert files_before and list_non_march_files() == files_before
    assert table.months_of(store.snapshot(), [date(2019, 3, 5)]).groupBy(
        "day"
    ).count().collect() == [(date(2019, 3, 31), 310)]


def test_upsert_matches_rows_appended_to_bucketed_table(store, pairs, set_conf):
    set_conf(BUCKET_BYTES_SETTING, "300")
    table = KeyedTable("table", ["key"])
    with store.update() as txn:
        table.start(txn, txn.hold(pairs(("a", 0), ("b", 0))))
        txn.append("table", pairs(("a", 1), ("c", 1)))
        table.upsert(txn, pairs(("a", 2)))
    assert_same_rows(store.read("table").collect(), [("a", 2), ("b", 0), ("c", 1)])


def test_partition_overwrite_preserves_other_partitions(store, pairs):
    with store.update() as txn:
        txn.replace("table", pairs(("a", 0), ("b", 0), ("c", 0)), F.col("key"))
        txn.replace(
            "table", pairs(("a", 1), ("d", 1)), F.col("key"), only=["a", "b", "d"]
        )
    assert_same_rows(store.read("table").collect(), [("a", 1), ("c", 0), ("d", 1)])
    assert store.snapshot().read("table", ["b"]).isEmpty()


def test_schema_mismatch_and_missing_table_raise(store, pairs):
    with store.update() as txn:
        written_df = txn.replace("table", pairs(("a", 1)), F.col("key"))
        with pytest.raises(ValueError, match="holds"):
            txn.append("table", written_df.drop("value"))
        with pytest.raises(LookupError):
            txn.read("absent")


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_scratch_space_requires_shared_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))
