"""Test all jobs on a shared warehouse: which models each one updates and what is visible to other sessions."""

from collections import Counter
from datetime import date

import pytest

from tendermill.analyses import queries as analyses
from tendermill.models.marts import COUNTRY, DAILY, SUMMARY
from tendermill.plans import queries, steps
from tendermill.plans.warehouse import MODELS, Warehouse
from tendermill.quality.queries import run_data_tests
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK
from tests.csv_exports import write_landing_folders
from tests.rows import append_rows, create_table_df, make_message, make_payment, record

NET_REVENUE_COLUMNS = {
    "payment_transactions": "net_revenue_usd",
    DAILY: "daily_net_revenue_usd",
    COUNTRY: "total_net_revenue_usd",
    SUMMARY: "net_revenue_usd",
}


def test_warehouse_lifecycle_from_load_to_reload(spark, tmp_path):
    writer = spark.newSession()
    reader = spark.newSession()
    warehouse_dir = str(tmp_path / "warehouse")
    payments = [
        make_payment("a", date_time="2019-08-05"),
        make_payment("b", date_time="2019-09-05", amount="40"),
    ]
    feeds_dir = append_rows(
        tmp_path / "feeds",
        acceptance_updates=[
            make_message(
                1, "2019-10-01", make_payment("b", date_time="2019-09-06", amount="7")
            ),
            make_message(
                2, "2019-10-02", make_payment("c", date_time="2019-10-01", amount="1")
            ),
        ],
        chargeback_updates=[make_message(1, "2019-10-02", record("a", "TRUE"))],
    )

    def get_net_revenues() -> tuple:
        """Return net revenue for transactions and the three marts, asserting temporary and permanent views agree."""
        subqueries = [
            f"(SELECT sum({column}) FROM {db}{name})"
            for db in ("", "cycle.")
            for name, column in NET_REVENUE_COLUMNS.items()
        ]
        totals = tuple(reader.sql(f"SELECT {', '.join(subqueries)}").first())
        assert totals[:4] == totals[4:]
        return totals[:4]

    steps.load(
        writer,
        *write_landing_folders(tmp_path, payments, [record("a"), record("b")]),
        warehouse_dir,
    )
    steps.build(writer, warehouse_dir, database="cycle")
    Warehouse(reader, warehouse_dir).publish()
    assert get_net_revenues() == (140, 140, 140, 140)
    queries.merge_acceptance_updates(writer, feeds_dir, warehouse_dir)
    assert get_net_revenues() == (108, 140, 140, 140)
    queries.merge_chargeback_updates(writer, feeds_dir, f"{warehouse_dir}/raw")
    assert get_net_revenues() == (8, 140, 140, 140)
    queries.backfill_summary_range(writer, feeds_dir, warehouse_dir)
    assert get_net_revenues() == (8, 140, 140, 107)
    queries.mart_country_metrics(writer, feeds_dir, warehouse_dir)
    assert get_net_revenues() == (8, 140, 8, 107)

    append_rows(
        tmp_path / "feeds",
        chargeback_updates=[make_message(2, "2019-10-03", record("c", "TRUE"))],
    )
    queries.incremental_daily_metrics(writer, feeds_dir, warehouse_dir)
    assert get_net_revenues() == (7, 7, 7, 7)
    steps.build(writer, warehouse_dir)
    queries.incremental_daily_metrics(writer, feeds_dir, warehouse_dir)
    assert get_net_revenues() == (7, 7, 7, 7)
    assert (
        steps.check(writer, warehouse_dir)
        .union(run_data_tests(writer, warehouse_dir))
        .filter("passed")
        .count()
        == 30
    )
    assert analyses.cvv_impact(writer, warehouse_dir).first().transaction_count == 3

    steps.load(
        writer,
        *write_landing_folders(tmp_path, [make_payment("z", amount="500")], []),
        warehouse_dir,
    )
    assert get_net_revenues() == (500, 7, 7, 7)
    queries.incremental_payment_summary(writer, feeds_dir, warehouse_dir, batches=1)
    assert get_net_revenues() == (507, 507, 507, 507)


@pytest.fixture
def upkeep(spark, set_conf, monkeypatch, tmp_path):
    """Provide a function that runs the maintenance cycle on data with duplicate and null references.

    The function returns the metrics for each step and the read count for each model.
    """
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    read_counts = Counter()
    original_summary = Warehouse.summary

    def summary_spy(warehouse, *args):
        summary_df = original_summary(warehouse, *args)
        read_counts.update(row.model for row in summary_df.select("model").collect())
        return summary_df

    def run_maintenance(**feeds) -> tuple[dict[str, list], list[int]]:
        duplicate = make_payment("a", date_time="2019-08-05")
        unique = make_payment("b", date_time="2019-09-05", amount="40")
        data_dir = append_rows(
            tmp_path / "data",
            acceptance_report=[
                duplicate,
                duplicate,
                unique,
                make_payment(None, date_time=None, amount="3"),
            ],
            chargeback_report=[
                record("a"),
                record("b"),
                record("b"),
                record(None, "TRUE"),
            ],
            **feeds,
        )
        landing_dirs = write_landing_folders(
            tmp_path, [make_payment("z", amount="500")], []
        )
        rows = queries.maintain_warehouse(spark, *landing_dirs, data_dir).collect()
        metrics = {}
        for row in sorted(rows, key=lambda row: MODELS.index(row.model)):
            metrics.setdefault(row.step, []).append(
                row.net_revenue_usd
                if row.model in NET_REVENUE_COLUMNS
                else row.row_count
            )
        return metrics, [read_counts[model] for model in MODELS]

    monkeypatch.setattr(Warehouse, "summary", summary_spy)
    return run_maintenance


def test_maintenance_rereads_only_changed_models(upkeep):
    disputes = [
        make_message(update_id, "2019-10-01", record(ref, "TRUE"))
        for update_id, ref in enumerate(["a", "b", None])
    ]
    metrics, read_counts = upkeep(chargeback_updates=disputes)
    assert metrics == {
        "build": [4, 4, 283, 283, 283, 283],
        "merge": [4, 3, 3, 283, 283, 283],
        "backfill": [4, 3, 3, 283, 283, 203],
        "refresh": [4, 3, 3, 3, 3, 3],
        "rebuild": [4, 3, 3, 3, 3, 3],
        "reload": [1, 0, 500, 500, 3, 3],
    }
    assert read_counts == [2, 3, 3, 4, 3, 4]


def test_maintenance_reports_noop_steps(upkeep):
    metrics, read_counts = upkeep()
    assert metrics.pop("reload") == [1, 0, 500, 500, 283, 283]
    assert metrics == dict.fromkeys(
        ["build", "merge", "backfill", "refresh", "rebuild"], [4, 4, 283, 283, 283, 283]
    )
    assert read_counts == [2, 2, 2, 3, 2, 3]


def test_refresh_recomputes_only_affected_days_and_removes_stale_values(
    spark, tmp_path
):
    payments = [
        make_payment("moved", date_time="2019-01-01", amount="1.00"),
        make_payment("untouched", date_time="2019-01-02"),
        make_payment("disputed", date_time="2019-03-03"),
    ]
    warehouse = Warehouse(
        spark.newSession(), None, append_rows(tmp_path, acceptance_report=payments)
    )
    warehouse.take_in()
    warehouse.rebuild_marts()

    def merge_update(report, row):
        warehouse.merge(
            {
                report: create_table_df(
                    warehouse.spark, report.feed, [make_message(1, "2019-10-01", row)]
                )
            }
        )

    merge_update(
        ACCEPTANCE, make_payment("moved", date_time="2019-01-04", amount="50.00")
    )
    assert {day.day for day in warehouse.refresh_marts()} == {1, 4}
    january_files = {
        file
        for file in warehouse.analytics.read(DAILY).inputFiles()
        if "2019-01" in file
    }
    merge_update(CHARGEBACK, record("disputed", "TRUE"))
    assert warehouse.refresh_marts() == {date(2019, 3, 3)}
    assert warehouse.refresh_marts() == set()

    daily_df = warehouse.analytics.read(DAILY)
    assert january_files and january_files < set(daily_df.inputFiles())
    assert {
        row.transaction_date.day: row.daily_net_revenue_usd
        for row in daily_df.collect()
    } == {2: 100, 3: 0, 4: 50}
    market = warehouse.analytics.read(COUNTRY).first()
    assert (market.min_accepted_amount_usd, market.first_transaction_date) == (
        50.0,
        date(2019, 1, 2),
    )


def test_rerun_without_new_messages_writes_nothing(spark, odd_dir, tmp_path):
    raw = Warehouse(spark, str(tmp_path)).raw
    queries.merge_chargeback_updates(spark, odd_dir, str(tmp_path), batches=3)
    version = raw.snapshot().version
    queries.merge_chargeback_updates(spark, odd_dir, str(tmp_path), batches=2)
    assert version == raw.snapshot().version == 4


def test_stale_updates_are_ignored_and_unused_folders_are_listed(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    append_rows(
        data_dir,
        chargeback_updates=[make_message(2, "2019-10-02", record("a", "TRUE"))],
    )
    queries.merge_chargeback_updates(spark, str(data_dir), output_dir)
    append_rows(
        data_dir,
        chargeback_updates=[make_message(1, "2019-10-01", record("a", "FALSE"))],
    )
    merged_df = queries.merge_chargeback_updates(spark, str(data_dir), output_dir)
    assert merged_df.select("chargeback", "update_id").collect() == [("TRUE", 2)]

    unused = [
        row.unused_folder.rpartition("/")[2]
        for row in steps.unused_folders(spark, output_dir).collect()
    ]
    assert unused and not any(
        folder in file for folder in unused for file in merged_df.inputFiles()
    )


def test_backfill_is_idempotent_and_limited_to_date_range(spark, tmp_path):
    dates_by_ref = {"before": "2019-08-31", "inside": "2019-09-01", "undated": None}
    corrections = [
        make_payment(ref, date_time=day, country="FR")
        for ref, day in dates_by_ref.items()
    ]
    data_dir = append_rows(
        tmp_path / "data",
        acceptance_report=[
            make_payment(ref, date_time=day) for ref, day in dates_by_ref.items()
        ],
        acceptance_updates=[
            make_message(update_id, "2019-10-01", row)
            for update_id, row in enumerate(corrections)
        ],
    )
    for _ in range(2):
        mart = queries.backfill_summary_range(spark, data_dir, str(tmp_path / "output"))
        assert mart.select("transaction_date", "country").orderBy(
            "transaction_date"
        ).collect() == [
            (None, "US"),
            (date(2019, 8, 31), "US"),
            (date(2019, 9, 1), "FR"),
        ]
    with pytest.raises(ValueError, match="no days"):
        queries.backfill_summary_range(
            spark,
            data_dir,
            str(tmp_path / "output"),
            date(2019, 2, 1),
            date(2019, 1, 1),
        )
