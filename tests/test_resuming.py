"""Recovery tests for stateful jobs: load incrementally, inject failures and compare with SQL over the full dataset."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tendermill.jobs import JOBS
from tendermill.operators.repeats import COPIES_PER_BLOCK
from tendermill.plain_sql import render_sql
from tendermill.plans.raw import rejected_table_name, null_reference_table_name
from tendermill.plans.warehouse import Warehouse
from tendermill.sources.reports import ACCEPTANCE, REPORTS
from tendermill.storage.store import WriteTransaction, Store
from tendermill.streaming import monitors, queries
from tendermill.streaming.ingest import INVALID_MESSAGES
from tests.compare import assert_matches_sql, assert_same_rows
from tests.concurrently import started_cases
from tests.csv_exports import write_export
from tests.odd_rows import generate_edge_case_tables
from tests.rows import append_rows, make_message, make_payment, record

STATEFUL_JOBS = [
    name
    for name in JOBS
    if name.startswith(("merge_", "incremental_", "stream_"))
    and name != "stream_report_files"
]


def delete_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is published but before it is committed to the checkpoint."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    failing_store_paths = set()
    original_publish = WriteTransaction.publish

    def publish_or_fail(txn: WriteTransaction) -> None:
        if any(
            store_path in txn.path_pattern(min(txn.tables))
            for store_path in tuple(failing_store_paths)
        ):
            raise InterruptedError("stopped before publishing")
        original_publish(txn)

    def run_interrupted(job: str) -> None:
        data_dir = job_dirs[job] / "data"
        output_dir = job_dirs[job] / "output"
        tables = generate_edge_case_tables(seed=1)
        session = spark.newSession()
        options = {} if job.startswith("stream_") else {"batches": 1}

        def run_job():
            return JOBS[job](session, str(data_dir), str(output_dir), **options)

        # The feeds are shuffled, so the second half contains duplicates of the first and out-of-order updates.
        append_rows(
            data_dir, **{report.name: tables[report.name] for report in REPORTS}
        )
        append_rows(
            data_dir, **{report.feed: tables[report.feed][::2] for report in REPORTS}
        )
        run_job()
        delete_last_checkpoint_commit(output_dir)
        append_rows(
            data_dir, **{report.feed: tables[report.feed][1::2] for report in REPORTS}
        )

        manifests_before = set(output_dir.rglob("manifests/*"))
        failing_store_paths.add(str(output_dir))
        with pytest.raises(
            (InterruptedError, StreamingQueryException),
            match="stopped before publishing",
        ):
            run_job()
        failing_store_paths.remove(str(output_dir))
        assert set(output_dir.rglob("manifests/*")) == manifests_before
        assert_matches_sql(run_job(), render_sql(job), data_dir)

    job_dirs = {job: tmp_path_factory.mktemp(job) for job in STATEFUL_JOBS}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(WriteTransaction, "publish", publish_or_fail)
        with started_cases(request, run_interrupted) as runs:
            yield runs


def test_running_stream_processes_new_files(spark, tmp_path):
    session = spark.newSession()
    data_dir = tmp_path / "data"
    store = Store(session, str(tmp_path / "output"))
    updates_df = ACCEPTANCE.stream_updates(session, append_rows(data_dir), max_bytes=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitors.watch_hourly_acceptance, updates_df, store, every="1 second"
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        for query in session.streams.active:
            try:
                for update_id in (1, 2, 1):
                    append_rows(
                        data_dir,
                        acceptance_updates=[
                            make_message(update_id, "2019-01-10T13:00", make_payment())
                        ],
                    )
                query.processAllAvailable()
            finally:
                query.stop()

    assert future.result().select("timely_messages", "gross_revenue_usd").collect() == [
        (2, 200.0)
    ]
    assert store.has_applied({monitors.HOURLY_ACCEPTANCE: 3})


def test_each_file_is_loaded_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    assert queries.stream_report_files(
        spark, str(landing_dir), str(output_dir)
    ).isEmpty()

    write_export(
        landing_dir / "first.csv",
        ACCEPTANCE,
        [make_payment("a"), make_payment("a")],
        closing_text="End of report",
    )
    queries.stream_report_files(spark, str(landing_dir), str(output_dir))
    delete_last_checkpoint_commit(output_dir)
    write_export(landing_dir / "second.csv", ACCEPTANCE, [make_payment("b")])
    for i in range(40):
        write_export(landing_dir / f"only a header {i}.csv", ACCEPTANCE, [])
    load_log_df = queries.stream_report_files(spark, str(landing_dir), str(output_dir))

    counts_df = load_log_df.select("file_name", "loaded_rows", "rejected_rows")
    assert_same_rows(counts_df.collect(), [("first.csv", 2, 1), ("second.csv", 1, 0)])
    store = Warehouse(spark, str(output_dir)).raw
    assert (
        store.read(ACCEPTANCE.name).count(),
        store.read(rejected_table_name(ACCEPTANCE)).count(),
    ) == (3, 1)


def test_invalid_messages_are_deduplicated_and_quarantined_with_reasons(
    spark, tmp_path
):
    invalid = make_message(1, "2019-10-01", make_payment(None, amount="N/A"))
    data_dir = append_rows(
        tmp_path / "data",
        acceptance_updates=[
            invalid,
            invalid,
            make_message(2, "2019-10-01", make_payment()),
        ],
    )
    assert (
        queries.stream_stage_payments(spark, data_dir, str(tmp_path / "output")).count()
        == 1
    )

    quarantine_df = Store(spark, str(tmp_path / "output")).read(INVALID_MESSAGES)
    assert quarantine_df.select("reasons", "message.amount").collect() == [
        ("null_reference, no_usd_amount", "N/A")
    ]


def test_chargeback_record_joins_late_arriving_payment(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    null_ref_message = make_message(9, "2019-10-01", make_payment(None))
    early_chargeback = make_message(1, "2019-10-01", record("a", "TRUE"))
    append_rows(
        data_dir,
        acceptance_updates=[null_ref_message],
        chargeback_updates=[early_chargeback],
    )
    assert queries.stream_payment_transactions(
        spark, str(data_dir), output_dir
    ).isEmpty()

    append_rows(
        data_dir,
        acceptance_updates=[
            null_ref_message,
            make_message(1, "2019-10-02", make_payment("a")),
        ],
    )
    transactions_df = queries.stream_payment_transactions(
        spark, str(data_dir), output_dir
    )
    assert transactions_df.select("external_ref", "is_chargeback").collect() == [
        ("a", True)
    ]
    assert Store(spark, output_dir).read(null_reference_table_name(ACCEPTANCE)).select(
        "update_id"
    ).collect() == [(9,)]


@pytest.mark.parametrize("job", ["payment_transactions", "stream_payment_transactions"])
def test_join_keeps_all_chargeback_records_when_duplicates_exceed_block_size(
    spark, tmp_path, job
):
    records = [record()] * (COPIES_PER_BLOCK + 7) + [record(chargeback="TRUE")]
    transactions_df = JOBS[job](
        spark.newSession(),
        append_rows(
            tmp_path, acceptance_report=[make_payment()], chargeback_report=records
        ),
    )
    assert dict(transactions_df.groupBy("is_chargeback").count().collect()) == {
        False: COPIES_PER_BLOCK + 7,
        True: 1,
    }


def test_missing_chargeback_goes_from_waiting_to_overdue_to_late_to_resolved(
    spark, tmp_path
):
    def append_and_get_outcomes(**tables):
        data_dir = append_rows(tmp_path / "data", **tables)
        return [
            row.outcome
            for row in queries.stream_missing_chargebacks(
                spark, data_dir, output_dir
            ).collect()
        ]

    output_dir = str(tmp_path / "output")
    assert append_and_get_outcomes(
        acceptance_updates=[make_message(1, "2019-10-01", make_payment("a"))],
        chargeback_updates=[make_message(1, "2019-10-04", record("other"))],
    ) == ["waiting"]
    assert append_and_get_outcomes(
        chargeback_updates=[make_message(2, "2019-10-04T00:00:01", record(None))]
    ) == ["overdue"]
    assert append_and_get_outcomes(
        chargeback_updates=[make_message(3, "2019-10-05", record("a"))]
    ) == ["late"]
    assert (
        append_and_get_outcomes(
            chargeback_updates=[make_message(4, "2019-10-04", record("a"))]
        )
        == []
    )


def test_missing_checkpoint_raises_instead_of_skipping_batches(
    spark, odd_dir, tmp_path
):
    queries.stream_chargeback_losses(spark, odd_dir, str(tmp_path / "original"))
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        queries.stream_chargeback_losses(spark, odd_dir, str(tmp_path / "restored"))
