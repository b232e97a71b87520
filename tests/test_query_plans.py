"""Test the physical plan properties that scalability depends on."""

import re
import subprocess
import sys
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tendermill.analyses import periods
from tendermill.analyses import queries as analyses
from tendermill.jobs import JOBS
from tendermill.models import derived, marts, staging
from tendermill.models.transactions import (
    count_chargeback_records,
    weighted_transactions,
    weighted_with_coverage,
)
from tendermill.operators.joins import large_lookup, lookup_join
from tendermill.plans.queries import (
    load_acceptance_files,
    mart_payment_summary,
    payment_transactions,
)
from tendermill.sources.reports import ACCEPTANCE
from tendermill.storage.buckets import BUCKET_BYTES_SETTING
from tests.compare import assert_same_frames
from tests.csv_exports import write_export
from tests.rows import append_rows, make_message, make_payment, record

NUM_PAYMENTS = 60_000


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_scanned_columns(plan: str) -> set[str]:
    return {
        column
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for column in re.findall(r"(\w+):", schema)
    }


def test_acceptance_rate_prunes_amount_and_exchange_rate_columns(
    spark, odd_dir, plan_of
):
    payments = staging.stage_payments(ACCEPTANCE.read(spark, odd_dir))
    daily_df = marts.daily_metrics(
        marts.transaction_measures(
            weighted_transactions(payments, derived.chargebacks(spark, odd_dir))
        )
    )
    plan = plan_of(periods.get_daily_acceptance(daily_df))
    assert get_scanned_columns(plan) == {
        "external_ref",
        "date_time",
        "state",
        "chargeback",
    }


def test_null_date_filter_does_not_parse_timestamps_twice(spark, odd_dir, plan_of):
    assert (
        plan_of(analyses.rolling_acceptance_rate(spark, odd_dir)).count(
            "as timestamp_ntz"
        )
        == 1
    )


def test_payment_json_is_parsed_after_join(spark, odd_dir, plan_of):
    result_dfs = analyses.missing_chargeback_transactions(
        spark, odd_dir
    ), derived.read_charged_back_transactions(spark, odd_dir)
    for df in result_dfs:
        plan_details = plan_of(df).split("\n\n", 1)[1]
        assert plan_details.index("Join type") < plan_details.index("from_json")


def test_date_filter_is_pushed_down_to_mart_scan(spark, odd_dir, plan_of):
    filtered_df = periods.get_summary_between(
        mart_payment_summary(spark, odd_dir), date(2019, 1, 1), date(2019, 1, 31)
    )
    assert "GreaterThanOrEqual(transaction_date,2019-01-01)" in plan_of(filtered_df)


def test_largest_chargebacks_apply_partial_limit_before_shuffle(
    spark, odd_dir, plan_of
):
    assert "row_number(), 5, Partial" in plan_of(
        analyses.largest_chargebacks_per_country(spark, odd_dir)
    )


@pytest.fixture
def skewed(spark, set_conf):
    """Return skewed payments and one chargeback record per reference.

    One third of the payments share a single reference, and another third have a null reference.
    """
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    df = spark.range(NUM_PAYMENTS, numPartitions=12)
    reference_expr = (
        "string(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END) AS external_ref"
    )
    return (
        df.selectExpr(reference_expr, "'ACCEPTED' AS state", "id AS amount_usd"),
        df.selectExpr("string(id) AS external_ref", "id % 10 = 0 AS is_chargeback"),
    )


@pytest.mark.parametrize("weigh", [weighted_transactions, weighted_with_coverage])
def test_hot_key_payments_are_distributed_across_tasks(skewed, weigh):
    per_task = weigh(*skewed).withColumn("task", F.spark_partition_id()).groupBy("task")
    _, sizes, revenues = zip(
        *per_task.agg(F.sum("copies"), F.sum("net_revenue_usd")).collect()
    )
    assert sum(sizes) == NUM_PAYMENTS and max(sizes) < NUM_PAYMENTS / 10
    assert sum(revenues) == sum(
        usd
        for usd in range(NUM_PAYMENTS)
        if usd % 3 == 2 or (usd % 3 == 1 and usd % 10)
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_handling_preserves_join_results(skewed, plan_of, how):
    joined_df = large_lookup(*skewed, ["external_ref"], how)
    assert "HashJoin" not in plan_of(joined_df)
    assert_same_frames(joined_df, lookup_join(*skewed, ["external_ref"], how))


def test_aqe_splits_skewed_lookup_join_on_aggregated_table(skewed, set_conf, plan_of):
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    payments, chargebacks = skewed
    revenue = (
        lookup_join(payments, count_chargeback_records(chargebacks), ["external_ref"])
        .groupBy("disputes")
        .sum("amount_usd")
    )
    revenue.collect()
    assert "skew=true" in plan_of(revenue)


def test_transaction_view_distributes_null_references_across_partitions(
    spark, skewed, tmp_path
):
    null_ref_payments = [
        make_payment(None, date_time=f"2019-01-01 {n // 60:02}:{n % 60:02}")
        for n in range(1440)
    ]
    df = payment_transactions(
        spark,
        append_rows(
            tmp_path, acceptance_report=null_ref_payments, chargeback_report=[record()]
        ),
    )
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1440 and max(partition_sizes) < 144


LOW_MEMORY_JOIN_SCRIPT = """
from tendermill.operators.joins import large_lookup
from tendermill.session import get_session

spark = get_session("local[1]", {"spark.memory.fraction": "0.05", "spark.sql.shuffle.partitions": "1"})
rows = spark.range(2_000_000).selectExpr("md5(string(id)) AS external_ref")
assert large_lookup(rows, rows.selectExpr("*", "1 AS records"), ["external_ref"], "inner").count() == 2_000_000
"""


def test_join_spills_when_lookup_table_exceeds_task_memory(pytestconfig):
    subprocess.run(
        [sys.executable, "-c", LOW_MEMORY_JOIN_SCRIPT],
        cwd=pytestconfig.rootpath,
        check=True,
        timeout=300,
    )


def count_rows_read(spark, job) -> int:
    """Run a job, evaluate its result and return the number of rows read from files, including scratch tables."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    job().write.format("noop").mode("append").save()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )


@pytest.fixture(scope="module")
def quarter_of_payments():
    days = [str(date(2019, 1, 1) + timedelta(offset)) for offset in range(90)]
    references = [f"{i * 7919 % 100_003:x}" for i in range(36_000)]
    return {
        "acceptance_report": [
            make_payment(ref, date_time=days[i % 90])
            for i, ref in enumerate(references)
        ],
        "chargeback_report": [
            record(ref, "FALSE" if i % 50 else "TRUE")
            for i, ref in enumerate(references)
        ],
    }


@pytest.mark.parametrize(
    ("job", "passes"),
    # One of the build's scans only counts rows and reads no columns.
    [("payment_transactions", 1.0), ("run_data_tests", 2.6), ("build_all_models", 3.1)],
)
def test_report_scan_count_is_within_limit(
    spark, tmp_path, quarter_of_payments, job, passes
):
    data_dir = append_rows(tmp_path, **quarter_of_payments)
    assert count_rows_read(spark, lambda: JOBS[job](spark, data_dir)) <= passes * 72_000


def test_load_reads_each_line_once(spark, tmp_path, quarter_of_payments):
    landing_dir = write_export(
        tmp_path / "export.csv", ACCEPTANCE, quarter_of_payments["acceptance_report"]
    )
    assert (
        count_rows_read(
            spark, lambda: load_acceptance_files(spark, landing_dir).limit(0)
        )
        == 36_001
    )


@pytest.mark.parametrize(
    "job",
    [
        "merge_acceptance_updates",
        "incremental_daily_metrics",
        "stream_declined_threshold",
        "stream_chargeback_losses",
    ],
)
def test_single_message_batch_reads_small_fraction_of_state(
    spark, set_conf, tmp_path, quarter_of_payments, job
):
    # Scale down buckets and Parquet pages to match the test data, so each file has dozens of pages as in production.
    set_conf(BUCKET_BYTES_SETTING, "20000")
    set_conf("parquet.page.row.count.limit", "20")
    set_conf("parquet.page.size.row.check.min", "20")
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")

    def append_batch(update_id: int, **tables) -> str:
        ref = quarter_of_payments["acceptance_report"][update_id]["external_ref"]
        day = f"2020-01-0{update_id}"
        tables["acceptance_updates"] = [make_message(update_id, day, make_payment(ref))]
        return append_rows(
            data_dir,
            **tables,
            chargeback_updates=[make_message(update_id, day, record(ref, "TRUE"))],
        )

    JOBS[job](spark, append_batch(1, **quarter_of_payments), output_dir)
    assert (
        count_rows_read(
            spark, lambda: JOBS[job](spark, append_batch(2), output_dir).limit(0)
        )
        < 36_000 / 3
    )
