"""Test the warehouse pipeline and persisted data quality checks through the Python API and the CLI."""

import pytest

from tendermill.analyses import queries as analyses
from tendermill.cli import build_parser, main
from tendermill.jobs import JOBS
from tendermill.models.marts import DAILY, MARTS, SUMMARY
from tendermill.models.staging import UnparseableValuesError
from tendermill.plain_sql import render_sql
from tendermill.plans import queries, steps
from tendermill.plans.warehouse import MODELS, Warehouse
from tendermill.quality import data_tests, rules
from tendermill.quality.queries import (
    data_test_failures,
    quarantine_bad_payments,
    run_data_tests,
)
from tendermill.sources.reports import ACCEPTANCE
from tendermill.storage.store import Store
from tests.compare import assert_matches_sql
from tests.csv_exports import write_landing_folders
from tests.odd_rows import generate_edge_case_tables
from tests.rows import append_rows, make_payment, record


def test_views_reflect_appends_to_raw_tables(spark, tmp_path):
    session = spark.newSession()
    queries.payment_transactions(
        session, append_rows(tmp_path, acceptance_report=[make_payment("a")])
    )
    append_rows(
        tmp_path,
        acceptance_report=[make_payment("b")],
        chargeback_report=[record("a", "TRUE")],
    )
    flags_df = session.sql(
        "SELECT external_ref, is_chargeback FROM payment_transactions"
    )
    assert dict(flags_df.collect()) == {"a": True, "b": False}


def test_transaction_view_keeps_all_rows_for_skewed_join_key(spark, tmp_path):
    append_rows(
        tmp_path,
        acceptance_report=[make_payment("hot")] * 25_000,
        chargeback_report=[record("hot", "TRUE")],
    )
    data_dir = append_rows(tmp_path, **generate_edge_case_tables())
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        queries.payment_transactions(session, data_dir),
        render_sql("payment_transactions"),
        data_dir,
    )


def test_failed_refresh_preserves_marts_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def fail_build(_aggregated_df):
        raise RuntimeError("stopped")

    def get_transaction_counts():
        return [
            warehouse.analytics.read(name).first().total_transactions for name in MARTS
        ]

    warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
    assert warehouse.refresh(
        *write_landing_folders(tmp_path, [make_payment("a")], [record("a")])
    )

    landing_dirs = write_landing_folders(tmp_path, [make_payment("b")] * 2, [])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(MARTS, SUMMARY, fail_build)
        warehouse.refresh(*landing_dirs)
    assert get_transaction_counts() == [1, 1, 1]

    assert not warehouse.refresh(*landing_dirs)
    assert get_transaction_counts() == [2, 2, 2]
    failed_tests_df = (
        warehouse.test_results().filter("NOT passed").select("model", "test")
    )
    assert dict(failed_tests_df.collect()) == {
        "stage_acceptance": "unique",
        "payment_transactions": "unique",
    }


def test_cli_steps_run_separately_and_publish_for_other_sessions(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    summary_dir = str(tmp_path / "summary")
    landing_dirs = write_landing_folders(
        tmp_path, [make_payment(state="PENDING")], [record()]
    )
    assert main(["load", *landing_dirs, warehouse_dir]) == 0
    assert (
        main(
            ["build", warehouse_dir, "--database", "payments", "--save-to", summary_dir]
        )
        == 0
    )
    assert main(["check", warehouse_dir]) == 1

    assert dict(
        spark.read.parquet(summary_dir).select("model", "row_count").collect()
    ) == dict.fromkeys(MODELS, 1)
    reader_session = spark.newSession()
    assert (
        reader_session.table("payments.payment_transactions").first().state == "PENDING"
    )
    assert reader_session.table(f"payments.{DAILY}").first().total_transactions == 1
    assert (
        reader_session.table("payments_raw.acceptance_report").first().file_name
        == "export.csv"
    )


def test_warehouse_analyses_use_stored_marts_and_loaded_reports(spark, tmp_path):
    session = spark.newSession()
    warehouse_dir = str(tmp_path / "warehouse")
    steps.load(
        session,
        *write_landing_folders(
            tmp_path, [make_payment("a"), make_payment("b")], [record("a", "TRUE")]
        ),
        warehouse_dir,
    )
    steps.build(session, warehouse_dir)

    weekly_df = analyses.weekly_metrics(spark, warehouse_dir)
    assert weekly_df.first().weekly_revenue == 100.0
    assert all(DAILY in file for file in weekly_df.inputFiles())
    assert (
        analyses.missing_chargeback_transactions(spark, warehouse_dir)
        .first()
        .external_ref
        == "b"
    )
    assert steps.sql(
        spark.newSession(), warehouse_dir, f"SELECT net_revenue_usd FROM {SUMMARY}"
    ).collect() == [(100.0,)]


def test_permanent_views_require_persistent_output_dir(spark, empty_dir):
    with pytest.raises(ValueError, match="lasting output folder"):
        queries.build_all_models(spark, empty_dir, database="payments")


def test_staging_logs_unparseable_counts_at_default_log_level(spark, tmp_path, caplog):
    session = spark.newSession()
    data_dir = append_rows(tmp_path, acceptance_report=[make_payment(amount="N/A")])
    with caplog.at_level("WARNING", logger="tendermill"):
        queries.stage_acceptance(session, data_dir)
    assert "'unreadable_amount': 1" in caplog.text
    assert session.table("unreadable_value_counts").first().unreadable_amount == 1
    with pytest.raises(UnparseableValuesError):
        queries.stage_acceptance(session, data_dir, strict=True)


@pytest.mark.parametrize(
    "job", [queries.payment_transactions, queries.build_all_models]
)
def test_warehouse_views_reflect_reload_by_another_session(spark, tmp_path, job):
    reader_session = spark.newSession()
    warehouse_dir = str(tmp_path / "warehouse")
    steps.load(
        spark.newSession(),
        *write_landing_folders(tmp_path, [make_payment("a")], [record("a")]),
        warehouse_dir,
    )
    job(reader_session, warehouse_dir)
    landing_dirs = write_landing_folders(
        tmp_path, [make_payment("b"), make_payment("c")], [record("b"), record("c")]
    )
    steps.load(spark.newSession(), *landing_dirs, warehouse_dir)
    assert [reader_session.table(name).count() for name in MODELS[:3]] == [2, 2, 2]


def test_duplicate_rows_in_stored_mart_fail_data_tests(spark, tmp_path):
    warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
    assert warehouse.refresh(
        *write_landing_folders(tmp_path, [make_payment()], [record()])
    )
    daily_df = warehouse.analytics.read(DAILY)
    warehouse.analytics.replace(DAILY, daily_df.union(daily_df))

    failed_tests_df = run_data_tests(warehouse.spark, warehouse.path).filter(
        "NOT passed"
    )
    assert failed_tests_df.select("model", "test", "failures").collect() == [
        (DAILY, "unique", 1)
    ]
    assert data_tests.last_test_status(warehouse.spark) is False
    assert data_test_failures(spark, warehouse.path).select(
        "value", "row_count"
    ).collect() == [("2019-01-10", 2)]


def test_refresh_from_files_propagates_data_test_status(spark, tmp_path):
    session = spark.newSession()
    assert data_tests.last_test_status(session) is None
    daily_df = queries.refresh_from_files(
        session, *write_landing_folders(tmp_path, [make_payment()], [record()])
    )
    assert daily_df.select("total_transactions", "daily_net_revenue_usd").collect() == [
        (1, 100.0)
    ]
    assert (
        data_tests.last_test_status(session)
        and session.table("data_test_results").count() == 15
    )
    assert (
        main(
            [
                "refresh_from_files",
                *write_landing_folders(tmp_path, [make_payment()] * 2, [record()]),
            ]
        )
        == 1
    )


def test_strict_mode_failure_leaves_warehouse_unchanged(spark, tmp_path):
    session = spark.newSession()
    warehouse_dir = tmp_path / "warehouse"
    steps.refresh(
        session,
        *write_landing_folders(tmp_path, [make_payment(amount=None)], []),
        str(warehouse_dir),
        strict=True,
    )
    paths_before = set(warehouse_dir.rglob("*"))

    invalid_batch = [make_payment("a"), make_payment("b", date_time="n/a", rates="{")]
    landing_dirs = write_landing_folders(tmp_path, invalid_batch, [])
    data_dir = append_rows(tmp_path, acceptance_report=invalid_batch)
    with pytest.raises(UnparseableValuesError) as exc_info:
        queries.refresh_from_files(
            session, *landing_dirs, str(warehouse_dir), strict=True
        )
    assert (
        exc_info.value.counts.unreadable_date_time,
        exc_info.value.counts.unreadable_rates,
    ) == (1, 1)
    assert main(["publish", data_dir, str(warehouse_dir), "--strict"]) == 1
    assert main(["build_all_models", data_dir, "--strict"]) == 1
    assert set(warehouse_dir.rglob("*")) == paths_before
    assert session.table("payment_transactions").select("external_ref").collect() == [
        ("p",)
    ]


def test_quarantine_lists_unparseable_columns(spark, tmp_path):
    data_dir = append_rows(
        tmp_path / "data",
        acceptance_report=[make_payment("a"), make_payment("b", amount="", rates="[]")],
    )
    runs_df = queries.strict_publish(
        spark.newSession(), data_dir, str(tmp_path / "warehouse")
    )
    daily_df = runs_df.filter(runs_df.model == DAILY).select(
        "run", "published", "unreadable_amounts", "net_revenue_usd"
    )
    assert sorted(daily_df.collect()) == [
        ("screened", True, 0, 100.0),
        ("whole", False, 1, 100.0),
    ]
    quarantine_df = Warehouse(spark, str(tmp_path / "warehouse")).audit.read(
        queries.UNREADABLE_PAYMENTS
    )
    assert quarantine_df.select("external_ref", "unreadable_columns").collect() == [
        ("b", "amount, rates")
    ]


def test_every_job_is_documented(pytestconfig):
    jobs_doc = (pytestconfig.rootpath / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []


def test_cli_options_are_parsed_to_parameter_types():
    args = build_parser().parse_args(
        ["recent_daily_trend", "data", "--days", "7", "--as-of", "2019-01-31"]
    )
    assert (args.data_dir, args.days, args.as_of.day) == ("data", 7, 31)


def test_every_payment_is_either_clean_or_quarantined(spark, odd_dir, tmp_path):
    for _ in range(2):
        quarantine_df = quarantine_bad_payments(spark, odd_dir, str(tmp_path))
    clean_df = Store(spark, str(tmp_path)).read(rules.CLEAN)
    assert (
        0
        < clean_df.count()
        == ACCEPTANCE.read(spark, odd_dir).count() - quarantine_df.count()
    )

    staging_tests = [
        test for test in data_tests.DECLARED_TESTS if test.model == "stage_acceptance"
    ]
    assert data_tests.log_test_results(
        data_tests.run_tests({"stage_acceptance": clean_df}, staging_tests)
    )


def test_failure_counts_for_each_data_test_type(spark):
    df = spark.createDataFrame(
        [(value,) for value in (None, None, 0, 100, 101, 101, 101, -1)], "value int"
    )
    tests = [
        data_tests.unique("model", "value"),
        data_tests.not_null("model", "value"),
        data_tests.accepted_values("model", "value", ["0"]),
        data_tests.accepted_range("model", "value", 0, 100),
    ]
    failures_df = data_tests.run_tests({"model": df}, tests).select("test", "failures")
    assert dict(failures_df.collect()) == {
        "unique": 1,
        "not_null": 2,
        "accepted_values": 3,
        "accepted_range": 4,
    }
