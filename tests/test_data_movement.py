"""Test how much data jobs shuffle, write and send to the driver when their tables are too large to broadcast."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tendermill.jobs import JOBS
from tendermill.models import derived
from tendermill.models.transactions import TRANSACTIONS
from tendermill.operators import sieves
from tendermill.operators.joins import batch_lookup_join, lookup_join
from tendermill.plain_sql import render_sql
from tendermill.plans.raw import days_changed_since
from tendermill.plans.warehouse import Warehouse
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK, REPORTS
from tendermill.storage import buckets
from tendermill.storage.buckets import BUCKET_BYTES_SETTING, KeyedTable
from tendermill.storage.store import Store
from tendermill.streaming.ingest import TRANSACTION_LEDGER
from tests.compare import assert_matches_sql, assert_same_frames, assert_same_rows
from tests.metrics import collect_stage_metrics
from tests.rows import append_rows, create_table_df, make_message, make_payment, record

NUM_PAYMENTS = 12_000
NUM_UPDATES = 600
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write reports with a few missing, duplicate or disputed chargeback records, and feeds that update a few rows."""
    days = [str(date(2019, 8, 15) + timedelta(offset)) for offset in range(20)]
    refs = [f"{i * 7919 % 100_003:x}" for i in range(NUM_PAYMENTS)]
    chargebacks = [
        record(ref, "FALSE" if i % 97 else "TRUE")
        for i, ref in enumerate(refs)
        if i % 89
    ]
    updates = [
        (i, f"2019-10-0{1 + i % 2}", ref) for i, ref in enumerate(refs[:NUM_UPDATES])
    ]
    return append_rows(
        tmp_path_factory.mktemp("movement"),
        acceptance_report=[
            make_payment(ref, date_time=days[i % 20])
            for i, ref in enumerate([*refs, None])
        ],
        chargeback_report=[*chargebacks, *chargebacks[::101], record(None)],
        acceptance_updates=[
            make_message(i, day, make_payment(ref, date_time=days[-1]))
            for i, day, ref in updates
        ],
        chargeback_updates=[
            make_message(i, day, record(ref, "TRUE")) for i, day, ref in updates
        ],
    )


@pytest.fixture
def as_if_large(set_conf):
    set_conf(BROADCAST_THRESHOLD_KEY, "-1")
    set_conf(BUCKET_BYTES_SETTING, "100000")


def count_full_shuffles(
    spark, job: str, data_dir: str, query_name: str | None = None
) -> int:
    """Return a job's shuffle volume in multiples of a full report, asserting that its result matches the reference SQL."""

    def run_job():
        assert_matches_sql(
            JOBS[job](spark, data_dir), render_sql(query_name or job), data_dir
        )

    return sum(
        round(num_rows / NUM_PAYMENTS)
        for num_rows in collect_stage_metrics(spark, "shuffleWriteRecords", run_job)
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_saturated_prefilter_does_not_change_join_result(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(sieves, "MAX_WORDS", 8)
    left_df = spark.range(3000).selectExpr("nullif(id % 1500, 7) AS key", "id")
    batch_df = spark.range(0, 2000, 7).selectExpr(
        "int(nullif(id, 14)) AS key", "id AS value"
    )
    assert_same_frames(
        batch_lookup_join(left_df, batch_df, ["key"], how),
        lookup_join(left_df, batch_df, ["key"], how),
    )


@pytest.mark.parametrize("bucket_bytes", [2**30, 100_000])
def test_ledger_write_does_not_buffer_rows_in_execution_memory(
    spark, data_dir, tmp_path, bucket_bytes
):
    # Use a session without the library's tuning, and input with duplicate and null references.
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, str(bucket_bytes))
    store = Store(session, str(tmp_path))
    payments_df = derived.payments(session, data_dir)
    duplicated_df = payments_df.union(payments_df)
    with store.update() as txn:
        assert (
            max(
                collect_stage_metrics(
                    session,
                    "peakExecutionMemory",
                    lambda: TRANSACTION_LEDGER.start(txn, duplicated_df),
                )
            )
            == 0
        )
    assert bool(store.snapshot().parts(TRANSACTION_LEDGER.name)) == (
        bucket_bytes < 2**30
    )
    assert_same_frames(store.read(TRANSACTION_LEDGER.name), duplicated_df)


def test_warehouse_summary_shuffles_only_references(spark, as_if_large, data_dir):
    warehouse = Warehouse(spark, None, data_dir)
    summary_rows = []
    warehouse.build()
    shuffle_counts = collect_stage_metrics(
        spark,
        "shuffleWriteRecords",
        lambda: summary_rows.extend(warehouse.summary().collect()),
    )
    assert sum(shuffle_counts) < 2.3 * NUM_PAYMENTS
    totals = [
        (row.total_transactions, row.net_revenue_usd)
        for row in summary_rows
        if row.total_transactions
    ]
    assert_same_rows(totals, [totals[0]] * 4)


def measure_max_broadcast_rows(spark, action) -> int:
    """Run `action` and return the row count of its largest broadcast."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query() -> int:
        spark.range(1).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_execution_id = run_marker_query()
    max_rows = 0
    action()
    for execution_id in range(start_execution_id + 1, run_marker_query()):
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toSeq())
        }
        broadcasts = (
            node
            for node in as_java(status_store.planGraph(execution_id).nodes())
            if node.name() == "BroadcastExchange"
        )
        for metric in (
            metric for node in broadcasts for metric in as_java(node.metrics())
        ):
            if metric.name() == "number of output rows":
                max_rows = max(
                    max_rows,
                    int(
                        metric_values.get(metric.accumulatorId(), "0").replace(",", "")
                    ),
                )
    return max_rows


def test_transaction_view_shuffles_few_full_payment_rows(spark, as_if_large, data_dir):
    # The only large shuffle contains the references (join keys) of both reports.
    assert count_full_shuffles(spark, "payment_transactions", data_dir) == 2


def test_large_report_view_reflects_reloaded_data(
    spark, as_if_large, data_dir, odd_dir
):
    warehouse = Warehouse(spark, None, data_dir)
    warehouse.publish_views()
    warehouse.load({report: report.read(spark, odd_dir) for report in REPORTS})
    assert_matches_sql(warehouse.model(TRANSACTIONS), render_sql(TRANSACTIONS), odd_dir)


def test_counting_transactions_shuffles_few_payments(spark, as_if_large, data_dir):
    def assert_transaction_count():
        assert (
            derived.read_weighted_transactions(spark, data_dir)
            .agg(F.sum("copies"))
            .first()[0]
            == NUM_PAYMENTS + 119
        )

    assert (
        sum(
            collect_stage_metrics(
                spark, "shuffleWriteRecords", assert_transaction_count
            )
        )
        < 1.3 * NUM_PAYMENTS
    )


def test_small_files_do_not_accumulate_in_a_partition(
    spark, set_conf, monkeypatch, tmp_path
):
    set_conf(BUCKET_BYTES_SETTING, "40000")
    monkeypatch.setattr(buckets, "MAX_SMALL_FILES", 1)
    store = Store(spark, str(tmp_path))
    table = KeyedTable("table", ["id"])
    with store.update() as txn:
        table.start(txn, spark.range(9000))
        for _ in range(2):
            table.upsert(txn, spark.range(1))
    assert (
        len(store.read("table").inputFiles()) == 2
        and store.read("table").count() == 9000
    )


@pytest.mark.parametrize("job", ["incremental_country_metrics", "mart_country_metrics"])
def test_highly_compressed_chargebacks_are_not_broadcast(
    spark, set_conf, tmp_path, job
):
    set_conf(BROADCAST_THRESHOLD_KEY, "100k")
    refs = [f"{i:040}" for i in range(2000)]
    data_dir = append_rows(
        tmp_path,
        acceptance_report=[make_payment(ref) for ref in [*refs, "unrecorded", None]],
        chargeback_report=[record(ref, "TRUE") for ref in refs],
        chargeback_updates=[make_message(1, "2019-10-01", record(refs[0]))],
    )

    def run_job():
        assert_matches_sql(JOBS[job](spark, data_dir), render_sql(job), data_dir)

    assert measure_max_broadcast_rows(spark, run_job) < len(refs) / 10


@pytest.fixture(scope="module")
def mostly_new_dir(tmp_path_factory):
    """Write reports and feeds where one message in 30 updates an existing reference, moving its payment to another month."""
    existing_refs = [f"{i * 7919 % 100_003:x}" for i in range(NUM_PAYMENTS)]
    days = ["2019-07-01", *["2019-08-15"] * (NUM_PAYMENTS - 1)]
    update_refs = [
        f"new-{i}" if i % 30 else existing_refs[i] for i in range(NUM_UPDATES)
    ]
    updates = [
        (i, f"2019-10-0{1 + i // 300}", ref)
        for i, ref in enumerate([*update_refs, existing_refs[0]])
    ]
    return append_rows(
        tmp_path_factory.mktemp("mostly-new"),
        acceptance_report=[
            make_payment(ref, date_time=day) for ref, day in zip(existing_refs, days)
        ],
        chargeback_report=[
            record(ref, "FALSE" if i > 30 else "TRUE")
            for i, ref in enumerate(existing_refs)
        ],
        acceptance_updates=[
            make_message(i, day, make_payment(ref, date_time=day))
            for i, day, ref in updates
        ],
        chargeback_updates=[
            make_message(i, day, record(ref)) for i, day, ref in updates
        ],
    )


def count_prefilter_keys(spark, monkeypatch, job: str, data_dir: str) -> int:
    """Count the prefilter keys a job sends through the driver, asserting that its result matches the reference SQL."""
    key_counts, prefilter_cls = [], sieves.Sieve

    def prefilter_spy(keys, expected_count):
        key_counts.append(expected_count)
        return prefilter_cls(keys, expected_count)

    monkeypatch.setattr(sieves, "Sieve", prefilter_spy)
    assert_matches_sql(JOBS[job](spark, data_dir), render_sql(job), data_dir)
    return sum(key_counts)


@pytest.mark.parametrize(
    "job", ["merge_acceptance_updates", "merge_chargeback_updates"]
)
def test_merge_looks_up_new_references_once(
    spark, as_if_large, monkeypatch, mostly_new_dir, job
):
    assert (
        NUM_UPDATES
        <= count_prefilter_keys(spark, monkeypatch, job, mostly_new_dir)
        < 1.1 * NUM_UPDATES
    )


def test_merging_stale_and_new_updates_together_loses_no_rows(
    spark, as_if_large, mostly_new_dir
):
    warehouse = Warehouse(spark, None, mostly_new_dir)
    updates_df = ACCEPTANCE.read_updates(spark, mostly_new_dir)
    for batch_filter in (f"update_id = {NUM_UPDATES}", f"update_id < {NUM_UPDATES}"):
        warehouse.merge({ACCEPTANCE: updates_df.filter(batch_filter)})
    merged_df = warehouse.raw.read(ACCEPTANCE.name).select(
        *ACCEPTANCE.columns, "update_id"
    )
    assert_matches_sql(
        merged_df, render_sql("merge_acceptance_updates"), mostly_new_dir
    )


@pytest.mark.parametrize("bucket_bytes", [2**30, 100_000])
def test_merge_scans_table_once_for_lookup_and_once_for_rewrite(
    spark, as_if_large, set_conf, data_dir, bucket_bytes
):
    set_conf(BUCKET_BYTES_SETTING, str(bucket_bytes))
    warehouse = Warehouse(spark, None, data_dir)
    warehouse.take_in()
    feeds = {report: report.read_updates(spark, data_dir) for report in REPORTS}
    # The first merge also counts the records, and the batch itself is read several times.
    assert (
        sum(
            collect_stage_metrics(spark, "inputRecords", lambda: warehouse.merge(feeds))
        )
        < 5 * NUM_PAYMENTS + 50 * NUM_UPDATES
    )
    for report in REPORTS:
        merged_df = warehouse.raw.read(report.name).select(*report.columns, "update_id")
        assert_matches_sql(merged_df, render_sql(f"merge_{report.feed}"), data_dir)


@pytest.mark.parametrize("bucket_bytes", [2**30, 2000])
def test_upsert_handles_null_keys_duplicate_keys_and_empty_batch(
    spark, as_if_large, set_conf, tmp_path, bucket_bytes
):
    set_conf(BUCKET_BYTES_SETTING, str(bucket_bytes))
    store = Store(spark, str(tmp_path))
    table = KeyedTable("table", ["key"])
    existing_df = spark.range(300).selectExpr("nullif(id % 100, 7) AS key", "id")
    updates_df = spark.range(0, 140, 7).selectExpr("nullif(id, 7) AS key", "-id AS id")
    with store.update() as txn:
        table.start(txn, existing_df)
        for batch_df in (updates_df.limit(0), updates_df):
            table.upsert(txn, txn.hold(batch_df))
    expected_df = existing_df.filter("id % 100 % 7 != 0").union(updates_df)
    assert_same_frames(store.read("table"), expected_df)
    assert_same_frames(
        spark.read.parquet(store.snapshot().path_pattern("table")), expected_df
    )
    assert not list(tmp_path.rglob("*held*"))


def test_stale_chargeback_update_does_not_mark_day_as_changed(spark, tmp_path):
    payments = [
        make_payment("a", date_time="2019-01-01"),
        make_payment("b", date_time="2019-01-02"),
    ]
    warehouse = Warehouse(
        spark, None, append_rows(tmp_path, acceptance_report=payments)
    )
    warehouse.take_in()
    for day, refs in (("2019-10-02", "a"), ("2019-10-01", "ab")):
        version = warehouse.raw.snapshot().version
        updates = [
            make_message(version * 10 + i, day, record(ref, "TRUE"))
            for i, ref in enumerate(refs)
        ]
        warehouse.merge({CHARGEBACK: create_table_df(spark, CHARGEBACK.feed, updates)})
    assert days_changed_since(warehouse.raw.snapshot(), version) == {date(2019, 1, 2)}
